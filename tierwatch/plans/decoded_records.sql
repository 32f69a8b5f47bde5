-- Valid metric records of the topic, one per (topic, partition, offset): the decoding rules in SQL.
decoded_records AS (
    SELECT
        TRY_CAST(trunc(TRY_CAST(json_extract_string(obj, '$.values[0]') AS DECIMAL(38, 18))) AS BIGINT) AS value,
        json_extract_string(obj, '$.dstypes[0]') AS dstype,
        json_extract_string(obj, '$.dsnames[0]') AS dsname,
        CAST(trunc(CAST(json_extract_string(obj, '$.time') AS DECIMAL(38, 9))) AS BIGINT) * 1000 AS time_ms,
        CAST(json_extract_string(obj, '$.interval') AS DOUBLE) AS "interval",
        json_extract_string(obj, '$.host') AS host,
        json_extract_string(obj, '$.plugin') AS plugin,
        json_extract_string(obj, '$.plugin_instance') AS plugin_instance,
        json_extract_string(obj, '$.type') AS type,
        json_extract_string(obj, '$.type_instance') AS type_instance,
        make_timestamp(CAST(trunc(CAST(json_extract_string(obj, '$.time') AS DECIMAL(38, 9))) AS BIGINT) * 1000000) AS event_time,
        seq,
        CAST(trunc(CAST(json_extract_string(obj, '$.time') AS DECIMAL(38, 18)) * 1000) AS BIGINT) AS time_exact_ms,
        "timestamp",
        obj
    FROM (
        SELECT
            seq,
            "timestamp",
            CASE json_type(doc) WHEN 'ARRAY' THEN json_extract(doc, '$[0]') ELSE doc END AS obj
        FROM (
            SELECT seq, "timestamp", CAST(txt AS JSON) AS doc
            FROM (
                SELECT DISTINCT ON (topic, "partition", "offset")
                    "offset" * 65536 + "partition" AS seq,
                    "timestamp",
                    TRY(decode(value)) AS txt
                FROM metric_messages
            )
            WHERE txt IS NOT NULL AND json_valid(txt)
        )
    )
    WHERE json_type(obj) = 'OBJECT'
      AND json_type(obj, '$.values[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(obj, '$.dstypes[0]') = 'VARCHAR'
      AND json_type(obj, '$.dsnames[0]') = 'VARCHAR'
      AND json_type(obj, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(obj, '$.interval') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(obj, '$.host') = 'VARCHAR'
      AND json_type(obj, '$.plugin') = 'VARCHAR'
      AND json_type(obj, '$.plugin_instance') = 'VARCHAR'
      AND json_type(obj, '$.type') = 'VARCHAR'
      AND json_type(obj, '$.type_instance') = 'VARCHAR'
      AND TRY_CAST(trunc(TRY_CAST(json_extract_string(obj, '$.values[0]') AS DECIMAL(38, 18))) AS BIGINT) IS NOT NULL
)
