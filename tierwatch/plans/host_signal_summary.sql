-- Per-host summary of eviction signals.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, count(*) AS signals,
       sum(64424509440 - size_after + CASE WHEN pressure THEN 64424509440 - disk_used ELSE 0 END) AS evict_bytes_sum,
       min(size_after) AS min_size, max(size_after) AS max_size,
       min(window_start) AS first_signal, max(window_start) AS last_signal
FROM walk WHERE size_after <> size_before
GROUP BY host
