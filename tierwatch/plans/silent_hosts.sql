-- Gaps of more than ten seconds between a host's consecutive complete windows.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM (
    SELECT host, lag(window_start) OVER (PARTITION BY host ORDER BY window_start) AS gap_start, window_start AS gap_end
    FROM snapshots
    WHERE mem_free IS NOT NULL AND mem_free <> -1 AND disk_used IS NOT NULL AND disk_used <> -1
)
WHERE epoch(gap_end) - epoch(gap_start) > 10
