-- Inventory records unusable as controller settings.
SELECT * FROM (
    SELECT DISTINCT ON (asset_id, updated_at)
        asset_id, updated_at, host,
        total_mem_bytes IS NULL AS total_missing,
        ramdisk_quota_bytes IS NULL AS quota_missing,
        ramdisk_quota_bytes IS NOT NULL AND NOT (ramdisk_quota_bytes > 0 AND ramdisk_quota_bytes % 536870912 = 0) AS quota_not_block,
        coalesce(ramdisk_quota_bytes > total_mem_bytes, false) AS quota_over_total,
        host <> lower(regexp_replace(host, '^\s+|\s+$', '', 'g')) AS name_not_clean
    FROM host_inventory
)
WHERE total_missing OR quota_missing OR quota_not_block OR quota_over_total OR name_not_clean
