-- Size before and after every acting window.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT host, window_start, size_before, size_after, size_after <> size_before AS changed
FROM walk
