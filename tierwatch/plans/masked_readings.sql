-- Windows where a last-arriving -1 hid a good free-memory or used-disk reading.
WITH
-- include: decoded_records
SELECT host, window_start, metric, hidden_value FROM (
    SELECT host, event_time AS window_start, 'mem_free' AS metric,
           arg_max(value, seq) FILTER (WHERE plugin = 'memory' AND type_instance = 'free') AS last,
           arg_max(value, seq) FILTER (WHERE plugin = 'memory' AND type_instance = 'free' AND value <> -1) AS hidden_value
    FROM decoded_records GROUP BY host, event_time
    UNION ALL
    SELECT host, event_time, 'disk_used',
           arg_max(value, seq) FILTER (WHERE plugin = 'df' AND type_instance = 'used'),
           arg_max(value, seq) FILTER (WHERE plugin = 'df' AND type_instance = 'used' AND value <> -1)
    FROM decoded_records GROUP BY host, event_time
)
WHERE last = -1 AND hidden_value IS NOT NULL
