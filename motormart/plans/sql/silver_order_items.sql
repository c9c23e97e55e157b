-- Silver order lines: cleaned, the latest landing per order_item_id wins, ties to
-- the greater remaining row (NULL lowest).
WITH cleaned AS (
    SELECT
        nullif(trim(order_item_id), '') AS order_item_id,
        nullif(trim(order_id), '') AS order_id,
        nullif(trim(product_id), '') AS product_id,
        CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+')
            THEN try_cast(trim(quantity) AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]{1,2})?')
            THEN try_cast(trim(unit_price) AS DECIMAL(12, 2)) END AS unit_price,
        landed_at
    FROM raw_order_items
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY landed_at DESC, order_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 quantity DESC NULLS LAST, unit_price DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT order_item_id, order_id, product_id, quantity, unit_price
FROM ranked
WHERE rn = 1
