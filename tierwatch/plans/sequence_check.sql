-- The publisher's numbered records on the topic, with gaps and repeats.
SELECT count(*) AS records, count(DISTINCT n) AS distinct_n, min(n) AS min_n, max(n) AS max_n,
       max(n) - min(n) + 1 - count(DISTINCT n) AS missing, count(*) - count(DISTINCT n) AS repeated
FROM (
    SELECT TRY_CAST(regexp_extract(txt, '^Element - (0|[1-9][0-9]*)$', 1) AS BIGINT) AS n
    FROM (
        SELECT DISTINCT ON (topic, "partition", "offset") TRY(decode(value)) AS txt FROM metric_messages
    )
    WHERE regexp_full_match(txt, 'Element - (0|[1-9][0-9]*)')
)
