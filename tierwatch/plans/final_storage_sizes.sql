-- Each host's size at the end of the input, with its signal count and last signal window.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT
    s.host,
    coalesce(w.final_size, 64424509440) AS final_size,
    coalesce(w.signals, 0) AS signals,
    w.last_signal_window
FROM (SELECT DISTINCT host FROM snapshots) s
LEFT JOIN (
    SELECT host,
           arg_max(size_after, window_start) AS final_size,
           count(*) FILTER (WHERE size_after <> size_before) AS signals,
           max(window_start) FILTER (WHERE size_after <> size_before) AS last_signal_window
    FROM walk GROUP BY host
) w USING (host)
