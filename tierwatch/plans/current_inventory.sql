-- One in-service inventory record per normalized host name.
SELECT host, asset_id, total_mem_bytes, ramdisk_quota_bytes, updated_at
FROM (
    SELECT
        lower(regexp_replace(host, '^\s+|\s+$', '', 'g')) AS host,
        asset_id, total_mem_bytes, ramdisk_quota_bytes, updated_at,
        row_number() OVER (
            PARTITION BY lower(regexp_replace(host, '^\s+|\s+$', '', 'g'))
            ORDER BY updated_at DESC, asset_id DESC
        ) AS rn
    FROM host_inventory
    WHERE retired_at IS NULL
)
WHERE rn = 1
