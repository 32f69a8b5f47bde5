-- Records, series and controller inputs per host window.
WITH
-- include: decoded_records
SELECT host, event_time AS window_start, count(*) AS records,
       count(DISTINCT (plugin, plugin_instance, type, type_instance)) AS series,
       bool_or(plugin = 'memory' AND type_instance = 'free') AS has_free,
       bool_or(plugin = 'df' AND type_instance = 'used') AS has_used
FROM decoded_records
GROUP BY host, event_time
