-- Product history by brute force: after every landed products file (one run
-- per landed_at), take Silver as it then stands and open a version wherever the
-- key's processed_at advances past every earlier run's, whatever else changed.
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
runs AS (
    SELECT DISTINCT landed_at AS run FROM raw_products
),
seen AS (
    SELECT r.run, c.*, row_number() OVER (
        PARTITION BY r.run, c.product_id
        ORDER BY c.processed_at DESC NULLS LAST, c.landed_at ASC,
                 c.product_name DESC NULLS LAST, c.brand DESC NULLS LAST, c.category DESC NULLS LAST,
                 c.margin DESC NULLS LAST, c.seasonality DESC NULLS LAST
    ) AS rn
    FROM runs r
    JOIN cleaned c ON c.landed_at <= r.run
    WHERE c.product_id IS NOT NULL
),
state AS (
    SELECT *, max(processed_at) OVER (
        PARTITION BY product_id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS before
    FROM seen
    WHERE rn = 1
),
opened AS (
    SELECT * FROM state
    WHERE processed_at IS NOT NULL AND (before IS NULL OR processed_at > before)
)
SELECT md5(product_id || '|' || CAST(epoch_us(processed_at) AS VARCHAR)) AS product_version_key,
       product_id, product_name, brand, category, margin, seasonality, processed_at,
       processed_at AS valid_from,
       lead(processed_at) OVER (PARTITION BY product_id ORDER BY processed_at) AS valid_to,
       processed_at AS updated_at
FROM opened
