-- Senders without an in-service inventory record, and in-service machines that send nothing.
WITH
-- include: decoded_records
, senders AS (
    SELECT DISTINCT lower(regexp_replace(host, '^\s+|\s+$', '', 'g')) AS host FROM decoded_records
),
known AS (
    SELECT DISTINCT lower(regexp_replace(host, '^\s+|\s+$', '', 'g')) AS host FROM host_inventory WHERE retired_at IS NULL
)
SELECT host, 'no_inventory' AS side FROM senders WHERE host NOT IN (SELECT host FROM known)
UNION ALL
SELECT host, 'no_metrics' FROM known WHERE host NOT IN (SELECT host FROM senders)
