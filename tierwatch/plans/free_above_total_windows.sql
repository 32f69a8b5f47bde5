-- Acting windows with free memory above the configured host total.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, window_start, mem_free, mem_free - 135199723520 AS excess
FROM snapshots
WHERE mem_free IS NOT NULL AND mem_free <> -1 AND disk_used IS NOT NULL AND disk_used <> -1
  AND abs(mem_free - 6759987712) >= 1073741824 AND mem_free > 135199723520
