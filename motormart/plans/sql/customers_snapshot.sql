-- Customer history by brute force: after every landed customers file (one run
-- per landed_at), take Silver as it then stands (latest processed_at, ties to
-- the earlier landing, then the greater row) and open a version wherever the
-- key's processed_at advances past every earlier run's.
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
runs AS (
    SELECT DISTINCT landed_at AS run FROM raw_customers
),
seen AS (
    SELECT r.run, c.*, row_number() OVER (
        PARTITION BY r.run, c.customer_id
        ORDER BY c.processed_at DESC NULLS LAST, c.landed_at ASC,
                 c.first_name DESC NULLS LAST, c.last_name DESC NULLS LAST, c.email DESC NULLS LAST,
                 c.city DESC NULLS LAST, c.derived_region DESC NULLS LAST
    ) AS rn
    FROM runs r
    JOIN cleaned c ON c.landed_at <= r.run
    WHERE c.customer_id IS NOT NULL
),
state AS (
    SELECT *, max(processed_at) OVER (
        PARTITION BY customer_id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS before
    FROM seen
    WHERE rn = 1
),
opened AS (
    SELECT * FROM state
    WHERE processed_at IS NOT NULL AND (before IS NULL OR processed_at > before)
)
SELECT md5(customer_id || '|' || CAST(epoch_us(processed_at) AS VARCHAR)) AS customer_version_key,
       customer_id, first_name, last_name, email, city, derived_region, processed_at,
       processed_at AS valid_from,
       lead(processed_at) OVER (PARTITION BY customer_id ORDER BY processed_at) AS valid_to,
       processed_at AS updated_at
FROM opened
