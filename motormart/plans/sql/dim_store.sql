-- Every store version with a current-version flag.
SELECT store_version_key, store_id, store_name, region, country, opened_date,
       valid_from, valid_to, valid_to IS NULL AS is_current, updated_at AS snapshot_updated_at
FROM stores_snapshot
