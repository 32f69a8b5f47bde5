-- Hourly per-host rollup of complete snapshots.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, date_trunc('hour', window_start) AS hour, count(*) AS windows, min(mem_free) AS min_free,
       max(mem_free) AS max_free, avg(mem_free) AS avg_free, max(disk_used) AS max_used
FROM snapshots
WHERE mem_free IS NOT NULL AND mem_free <> -1 AND disk_used IS NOT NULL AND disk_used <> -1
GROUP BY host, date_trunc('hour', window_start)
