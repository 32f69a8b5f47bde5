-- Payloads stored at more than one (topic, partition, offset).
SELECT decode(value) AS payload, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT DISTINCT ON (topic, "partition", "offset") value, "offset" * 65536 + "partition" AS seq
    FROM metric_messages
    WHERE value IS NOT NULL AND octet_length(value) > 0
)
GROUP BY value
HAVING count(*) > 1
