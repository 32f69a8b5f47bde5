-- Fleet funnel from windows to signals.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT
    (SELECT count(*) FROM snapshots) AS windows,
    (SELECT count(*) FROM snapshots WHERE mem_free IS NOT NULL AND mem_free <> -1 AND disk_used IS NOT NULL AND disk_used <> -1) AS complete,
    (SELECT count(*) FROM acting) AS outside_deadband,
    (SELECT count(*) FROM walk WHERE size_after <> size_before) AS signals,
    (SELECT count(*) FROM walk WHERE size_after <> size_before AND size_after = 0) AS at_zero,
    (SELECT count(*) FROM walk WHERE size_after <> size_before AND size_after = 64424509440) AS at_quota,
    (SELECT coalesce(sum(64424509440 - size_after + CASE WHEN pressure THEN 64424509440 - disk_used ELSE 0 END), 0)
     FROM walk WHERE size_after <> size_before) AS evict_bytes_sum
