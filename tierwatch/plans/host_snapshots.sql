-- Per host and one-second window, the last-arriving value of each controller reading.
WITH
-- include: decoded_records
SELECT
    host,
    event_time AS window_start,
    arg_max(value, seq) FILTER (WHERE plugin = 'memory' AND type_instance = 'free') AS mem_free,
    arg_max(value, seq) FILTER (WHERE plugin = 'memory' AND type_instance = 'cached') AS mem_cached,
    arg_max(value, seq) FILTER (WHERE plugin = 'df' AND type_instance = 'free') AS disk_free,
    arg_max(value, seq) FILTER (WHERE plugin = 'df' AND type_instance = 'used') AS disk_used
FROM decoded_records
GROUP BY host, event_time
