-- Every product version with a current-version flag.
SELECT product_version_key, product_id, product_name, brand, category, margin, seasonality,
       valid_from, valid_to, valid_to IS NULL AS is_current, updated_at AS snapshot_updated_at
FROM products_snapshot
