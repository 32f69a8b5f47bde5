-- One row per data source value of each valid record.
WITH
-- include: decoded_records
SELECT seq, CAST(i AS INTEGER) AS value_index,
       CASE WHEN json_type(obj, '$.values[' || i || ']') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(obj, '$.values[' || i || ']') AS DECIMAL(38, 12)) END AS amount,
       CASE WHEN json_type(obj, '$.dstypes[' || i || ']') = 'VARCHAR'
            THEN json_extract_string(obj, '$.dstypes[' || i || ']') END AS dstype,
       CASE WHEN json_type(obj, '$.dsnames[' || i || ']') = 'VARCHAR'
            THEN json_extract_string(obj, '$.dsnames[' || i || ']') END AS dsname,
       host, plugin, plugin_instance, type, type_instance, event_time
FROM decoded_records, range(CAST(json_array_length(obj, '$.values') AS BIGINT)) t(i)
