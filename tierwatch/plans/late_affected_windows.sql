-- Windows whose free memory or used disk change when the late records are left out.
WITH
-- include: decoded_records
, arrivals AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "offset" * 65536 + "partition" AS seq, "timestamp" AS arrived
    FROM metric_messages
),
ordered AS (
    SELECT a.seq, d.host, d.event_time, d.time_ms,
           max(d.time_ms) OVER (ORDER BY a.arrived, a.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
    FROM arrivals a LEFT JOIN decoded_records d USING (seq)
),
late AS (
    SELECT * FROM ordered WHERE time_ms IS NOT NULL AND max_seen_ms >= time_ms + 2000
)
SELECT * FROM (
    SELECT host, event_time AS window_start,
        arg_max(value, seq) FILTER (WHERE plugin = 'memory' AND type_instance = 'free') AS mem_free,
        arg_max(value, seq) FILTER (WHERE plugin = 'df' AND type_instance = 'used') AS disk_used,
        arg_max(value, seq) FILTER (WHERE plugin = 'memory' AND type_instance = 'free' AND seq NOT IN (SELECT seq FROM late)) AS mem_free_on_time,
        arg_max(value, seq) FILTER (WHERE plugin = 'df' AND type_instance = 'used' AND seq NOT IN (SELECT seq FROM late)) AS disk_used_on_time
    FROM decoded_records
    GROUP BY host, event_time
)
WHERE mem_free IS DISTINCT FROM mem_free_on_time OR disk_used IS DISTINCT FROM disk_used_on_time
