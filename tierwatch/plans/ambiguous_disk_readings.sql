-- Windows where several mounts or units report df used.
WITH
-- include: decoded_records
SELECT host, event_time AS window_start, count(DISTINCT (plugin_instance, type)) AS sources, count(*) AS readings,
       arg_max(plugin_instance, seq) AS chosen_instance, arg_max(type, seq) AS chosen_type
FROM decoded_records
WHERE plugin = 'df' AND type_instance = 'used'
GROUP BY host, event_time
HAVING count(DISTINCT (plugin_instance, type)) > 1
