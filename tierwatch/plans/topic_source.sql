-- The topic with its record schema and arrival order, one row per record.
SELECT DISTINCT ON (topic, "partition", "offset")
    "offset" * 65536 + "partition" AS seq, TRY(decode("key")) AS key_text, TRY(decode(value)) AS message,
    "partition", "offset", "timestamp"
FROM metric_messages
