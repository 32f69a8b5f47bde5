-- Machines reporting under several spellings of their name.
WITH
-- include: decoded_records
SELECT canonical, list_sort(list(DISTINCT host)) AS variants, count(*) AS records
FROM (
    SELECT host, split_part(lower(regexp_replace(host, '^\s+|\s+$', '', 'g')), '.', 1) AS canonical
    FROM decoded_records
)
GROUP BY canonical
HAVING count(DISTINCT host) >= 2
