-- Order fact: orders with at least one line and a calendar date; gross is the sum
-- of line revenue, split into net (flag 0) and cancelled (flag 1).
WITH joined AS (
    SELECT o.order_id, o.date_id, d.date AS full_date, o.store_id, o.customer_id, o.status,
           o.sla_status, o.delivery_days, o.cancelled_flag, sum(i.line_revenue) AS gross
    FROM orders_stg o
    JOIN order_items_stg i ON o.order_id = i.order_id
    JOIN calendar_dates d ON o.date_id = d.date_id
    GROUP BY ALL
)
SELECT order_id, date_id, full_date, store_id, customer_id, status, sla_status, delivery_days,
       cancelled_flag,
       CAST(gross AS DECIMAL(28, 2)) AS gross_order_value,
       CAST(CASE WHEN cancelled_flag = 0 THEN gross ELSE 0 END AS DECIMAL(28, 2)) AS net_order_revenue,
       CAST(CASE WHEN cancelled_flag = 1 THEN gross ELSE 0 END AS DECIMAL(28, 2)) AS cancelled_order_value,
       TIMESTAMP '2026-02-01 00:00:00' AS loaded_at
FROM joined
