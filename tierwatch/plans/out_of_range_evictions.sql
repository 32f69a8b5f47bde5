-- Signals whose eviction amount is zero, negative or above the quota.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, window_start, size_bytes, evict_bytes, disk_used
FROM (SELECT host, window_start, size_after AS size_bytes, pressure, disk_used, 64424509440 - size_after + CASE WHEN pressure THEN 64424509440 - disk_used ELSE 0 END AS evict_bytes FROM walk WHERE size_after <> size_before)
WHERE evict_bytes <= 0 OR evict_bytes > 64424509440
