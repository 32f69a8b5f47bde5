-- Signals and bytes to evict per host and UTC hour.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, date_trunc('hour', window_start) AS hour, count(*) AS signals, sum(evict_bytes) AS evict_bytes_sum
FROM (SELECT host, window_start, size_after AS size_bytes, pressure, disk_used, 64424509440 - size_after + CASE WHEN pressure THEN 64424509440 - disk_used ELSE 0 END AS evict_bytes FROM walk WHERE size_after <> size_before)
GROUP BY host, date_trunc('hour', window_start)
