-- Senders seen on the topic.
WITH
-- include: decoded_records
SELECT d.host, count(*) AS records, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(DISTINCT event_time) AS windows, count(DISTINCT seq % 65536) AS partitions
FROM decoded_records d
GROUP BY d.host
