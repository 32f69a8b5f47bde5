-- Hosts shrunk to size 0, when, and whether a later signal grew them again.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, min(window_start) FILTER (WHERE size_bytes = 0) AS first_zero_window,
       count(*) FILTER (WHERE size_bytes = 0) AS zero_signals,
       coalesce(max(window_start) FILTER (WHERE size_bytes > 0) > min(window_start) FILTER (WHERE size_bytes = 0), false) AS recovered
FROM (SELECT host, window_start, size_after AS size_bytes, pressure, disk_used, 64424509440 - size_after + CASE WHEN pressure THEN 64424509440 - disk_used ELSE 0 END AS evict_bytes FROM walk WHERE size_after <> size_before)
GROUP BY host
HAVING count(*) FILTER (WHERE size_bytes = 0) > 0
