-- Silver products: cleaned (margin a plain fraction of at most four places),
-- latest processed_at per product_id, ties to the earlier landing, then the greater row.
WITH cleaned AS (
    SELECT
        nullif(trim(product_id), '') AS product_id,
        nullif(trim(product_name), '') AS product_name,
        nullif(trim(brand), '') AS brand,
        nullif(trim(category), '') AS category,
        CASE WHEN regexp_full_match(trim(margin), '[+-]?[0-9]+(\.[0-9]{1,4})?')
            THEN try_cast(trim(margin) AS DECIMAL(5, 4)) END AS margin,
        nullif(trim(seasonality), '') AS seasonality,
        CASE
            WHEN regexp_full_match(trim(processed_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(processed_at), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(processed_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(processed_at), '%Y-%m-%d')
        END AS processed_at,
        landed_at
    FROM raw_products
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY processed_at DESC NULLS LAST, landed_at ASC,
                 product_name DESC NULLS LAST, brand DESC NULLS LAST, category DESC NULLS LAST,
                 margin DESC NULLS LAST, seasonality DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT product_id, product_name, brand, category, margin, seasonality, processed_at
FROM ranked
WHERE rn = 1
