-- Every landed instant at which an order's Silver row was new or replaced. An event
-- replaces an earlier landed one only with a greater processed_at (NULL lowest).
WITH cleaned AS (
    SELECT
        nullif(trim(order_id), '') AS order_id,
        landed_at,
        upper(nullif(trim(status), '')) AS status,
        CASE WHEN regexp_full_match(trim(cancelled_flag), '[+-]?[0-9]+')
            THEN try_cast(trim(cancelled_flag) AS INTEGER) END AS cancelled_flag,
        CASE
            WHEN regexp_full_match(trim(processed_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(processed_at), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(processed_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(processed_at), '%Y-%m-%d')
        END AS processed_at,
        row_number() OVER (
            PARTITION BY nullif(trim(order_id), ''), landed_at
            ORDER BY processed_at DESC NULLS LAST, nullif(trim(customer_id), '') DESC NULLS LAST,
                     nullif(trim(store_id), '') DESC NULLS LAST, order_date DESC NULLS LAST,
                     upper(nullif(trim(status), '')) DESC NULLS LAST
        ) AS rn
    FROM raw_orders
),
steps AS (
    SELECT *,
        coalesce(processed_at, TIMESTAMP '0001-01-01') AS reached,
        max(coalesce(processed_at, TIMESTAMP '0001-01-01')) OVER (
            PARTITION BY order_id ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached_before
    FROM cleaned
    WHERE rn = 1
)
SELECT
    order_id,
    landed_at AS changed_at,
    CASE WHEN reached_before IS NULL THEN 'insert' ELSE 'update' END AS change,
    lag(status) OVER (PARTITION BY order_id ORDER BY landed_at) AS previous_status,
    status,
    cancelled_flag,
    processed_at
FROM steps
WHERE reached_before IS NULL OR reached > reached_before
