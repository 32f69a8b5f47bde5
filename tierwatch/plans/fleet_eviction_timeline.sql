-- Per second: hosts told to evict, bytes, and how many under memory pressure.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT window_start, count(*) AS hosts, sum(evict_bytes) AS evict_bytes_sum, count(*) FILTER (WHERE pressure) AS pressured
FROM (SELECT host, window_start, size_after AS size_bytes, pressure, disk_used, 64424509440 - size_after + CASE WHEN pressure THEN 64424509440 - disk_used ELSE 0 END AS evict_bytes FROM walk WHERE size_after <> size_before)
GROUP BY window_start
