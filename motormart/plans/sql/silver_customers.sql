-- Silver customers: cleaned (email lower-cased, other text as sent), latest
-- processed_at per customer_id, ties to the earlier landing, then the greater row.
WITH cleaned AS (
    SELECT
        nullif(trim(customer_id), '') AS customer_id,
        nullif(trim(first_name), '') AS first_name,
        nullif(trim(last_name), '') AS last_name,
        lower(nullif(trim(email), '')) AS email,
        nullif(trim(city), '') AS city,
        nullif(trim(derived_region), '') AS derived_region,
        CASE
            WHEN regexp_full_match(trim(processed_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(processed_at), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(processed_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(processed_at), '%Y-%m-%d')
        END AS processed_at,
        landed_at
    FROM raw_customers
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY processed_at DESC NULLS LAST, landed_at ASC,
                 first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                 city DESC NULLS LAST, derived_region DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT customer_id, first_name, last_name, email, city, derived_region, processed_at
FROM ranked
WHERE rn = 1
