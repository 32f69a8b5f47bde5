-- Maximal runs of consecutive pressured seconds per host.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, min(window_start) AS episode_start, max(window_start) AS episode_end, count(*) AS windows, min(mem_free) AS min_free
FROM (
    SELECT host, window_start, mem_free,
           CAST(epoch(window_start) AS BIGINT) - row_number() OVER (PARTITION BY host ORDER BY window_start) AS run
    FROM snapshots
    WHERE mem_free IS NOT NULL AND mem_free <> -1 AND disk_used IS NOT NULL AND disk_used <> -1
      AND CAST(135199723520 - mem_free AS REAL) / CAST(135199723520 AS REAL) >= CAST(0.95 AS REAL)
)
GROUP BY host, run
