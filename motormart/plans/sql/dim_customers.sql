-- Every customer version with a full name and a current-version flag.
SELECT customer_version_key, customer_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name,
       email, city, derived_region, valid_from, valid_to,
       valid_to IS NULL AS is_current,
       updated_at AS snapshot_updated_at
FROM customers_snapshot
