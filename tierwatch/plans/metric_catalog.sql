-- Metric series with volume, sender count and time range.
WITH
-- include: decoded_records
SELECT plugin, plugin_instance, type, type_instance, count(*) AS records, count(DISTINCT host) AS hosts,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM decoded_records
GROUP BY plugin, plugin_instance, type, type_instance
