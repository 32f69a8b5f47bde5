-- Rows behind a one-second watermark advanced record by record, per host and UTC hour.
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
SELECT host, date_trunc('hour', event_time) AS hour, count(*) AS dropped_rows, max(max_seen_ms - time_ms) AS max_lateness_ms
FROM late
GROUP BY host, date_trunc('hour', event_time)
