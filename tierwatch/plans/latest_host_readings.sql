-- Each host's most recent value of every controller reading it sent.
WITH
-- include: decoded_records
SELECT host, metric, arg_max(value, (event_time, seq)) AS value, max(event_time) AS event_time
FROM (
    SELECT *, CASE
        WHEN plugin = 'memory' AND type_instance = 'free' THEN 'mem_free'
        WHEN plugin = 'memory' AND type_instance = 'cached' THEN 'mem_cached'
        WHEN plugin = 'df' AND type_instance = 'free' THEN 'disk_free'
        WHEN plugin = 'df' AND type_instance = 'used' THEN 'disk_used'
    END AS metric
    FROM decoded_records
)
WHERE metric IS NOT NULL
GROUP BY host, metric
