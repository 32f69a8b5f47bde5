-- The ten hosts asked to evict the most bytes, ties by host name.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT CAST(row_number() OVER (ORDER BY evict_bytes_sum DESC, host ASC) AS INTEGER) AS rank, host, evict_bytes_sum
FROM (SELECT host, sum(evict_bytes) AS evict_bytes_sum FROM (SELECT host, window_start, size_after AS size_bytes, pressure, disk_used, 64424509440 - size_after + CASE WHEN pressure THEN 64424509440 - disk_used ELSE 0 END AS evict_bytes FROM walk WHERE size_after <> size_before) GROUP BY host)
ORDER BY evict_bytes_sum DESC, host ASC
LIMIT 10
