-- Snapshots with free memory and used disk present and not the -1 sentinel.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, window_start, mem_free, mem_cached, disk_free, disk_used
FROM snapshots
WHERE mem_free IS NOT NULL AND mem_free <> -1 AND disk_used IS NOT NULL AND disk_used <> -1
