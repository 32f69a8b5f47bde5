-- The typed metric table: one row per valid record.
WITH
-- include: decoded_records
SELECT value, dstype, dsname, time_ms, "interval", host, plugin, plugin_instance, type, type_instance, event_time, seq
FROM decoded_records
