-- Maximal runs of missing offsets per partition.
SELECT "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end, next_offset - "offset" - 1 AS missing
FROM (
    SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS next_offset
    FROM (SELECT DISTINCT "partition", "offset" FROM metric_messages)
)
WHERE next_offset - "offset" > 1
