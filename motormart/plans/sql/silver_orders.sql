-- Silver orders: every landed order event cleaned, then the latest per order_id
-- (greatest processed_at, NULL lowest; ties to the earlier landing, then the
-- greater remaining row, NULL lowest).
WITH cleaned AS (
    SELECT
        nullif(trim(order_id), '') AS order_id,
        nullif(trim(customer_id), '') AS customer_id,
        nullif(trim(store_id), '') AS store_id,
        CASE
            WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(order_date), '%Y-%m-%d')
        END AS order_date,
        upper(nullif(trim(status), '')) AS status,
        nullif(trim(region), '') AS region,
        CASE WHEN regexp_full_match(trim(delivery_days), '[+-]?[0-9]+')
            THEN try_cast(trim(delivery_days) AS INTEGER) END AS delivery_days,
        lower(nullif(trim(sla_status), '')) AS sla_status,
        CASE WHEN regexp_full_match(trim(cancelled_flag), '[+-]?[0-9]+')
            THEN try_cast(trim(cancelled_flag) AS INTEGER) END AS cancelled_flag,
        CASE
            WHEN regexp_full_match(trim(processed_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(processed_at), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(processed_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(processed_at), '%Y-%m-%d')
        END AS processed_at,
        landed_at
    FROM raw_orders
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY processed_at DESC NULLS LAST, landed_at ASC,
                 customer_id DESC NULLS LAST, store_id DESC NULLS LAST, order_date DESC NULLS LAST,
                 status DESC NULLS LAST, region DESC NULLS LAST, delivery_days DESC NULLS LAST,
                 sla_status DESC NULLS LAST, cancelled_flag DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT order_id, customer_id, store_id, order_date, status, region, delivery_days, sla_status,
       cancelled_flag, processed_at
FROM ranked
WHERE rn = 1
