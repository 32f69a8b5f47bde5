-- Direction reversals of each host's tier size over its signals.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, count(*) AS signals, count(*) FILTER (WHERE up <> prev_up) AS reversals
FROM (
    SELECT host, up, lag(up) OVER (PARTITION BY host ORDER BY window_start) AS prev_up
    FROM (
        SELECT host, window_start,
               size_bytes > coalesce(lag(size_bytes) OVER (PARTITION BY host ORDER BY window_start), 64424509440) AS up
        FROM (SELECT host, window_start, size_after AS size_bytes, pressure, disk_used, 64424509440 - size_after + CASE WHEN pressure THEN 64424509440 - disk_used ELSE 0 END AS evict_bytes FROM walk WHERE size_after <> size_before)
    )
)
GROUP BY host
HAVING count(*) >= 2
