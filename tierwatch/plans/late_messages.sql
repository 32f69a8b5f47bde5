-- Valid records that arrived after their window closed under a record-at-a-time watermark.
WITH
-- include: decoded_records
, arrivals AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "offset" * 65536 + "partition" AS seq, "timestamp"
    FROM metric_messages
),
ordered AS (
    SELECT a.seq, a."timestamp", d.host, d.event_time, d.time_ms,
           max(d.time_ms) OVER (ORDER BY a."timestamp", a.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
    FROM arrivals a LEFT JOIN decoded_records d USING (seq)
)
SELECT seq, host, event_time, make_timestamp(max_seen_ms * 1000) AS max_seen, max_seen_ms - time_ms AS lateness_ms
FROM ordered
WHERE time_ms IS NOT NULL AND max_seen_ms >= time_ms + 2000
