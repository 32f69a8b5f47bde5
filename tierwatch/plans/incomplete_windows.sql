-- Snapshots the controller skips, with the missing reading flagged.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, window_start,
       mem_free IS NULL OR mem_free = -1 AS no_free,
       disk_used IS NULL OR disk_used = -1 AS no_used
FROM snapshots
WHERE mem_free IS NULL OR mem_free = -1 OR disk_used IS NULL OR disk_used = -1
