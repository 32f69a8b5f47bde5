-- Eviction signals: the controller as a recursive walk over each host's acting windows.
-- Single-precision steps use REAL, which DuckDB keeps in float32; trunc comes before
-- every cast to BIGINT because that cast rounds.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT
    host,
    window_start,
    size_after AS size_bytes,
    64424509440 - size_after + CASE WHEN pressure THEN 64424509440 - disk_used ELSE 0 END AS evict_bytes
FROM walk
WHERE size_after <> size_before
