-- Product-day fact from lines of known orders, no calendar join.
SELECT i.product_id, o.date_id,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(sum(CASE WHEN o.cancelled_flag = 0 THEN i.line_revenue ELSE 0 END) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(i.line_revenue) AS DECIMAL(28, 2)) AS gross_revenue,
       CAST(sum(CASE WHEN o.cancelled_flag = 1 THEN i.line_revenue ELSE 0 END) AS DECIMAL(28, 2)) AS cancelled_revenue,
       count(DISTINCT i.order_id) AS order_count,
       TIMESTAMP '2026-02-01 00:00:00' AS loaded_at
FROM order_items_stg i
JOIN orders_stg o ON i.order_id = o.order_id
GROUP BY i.product_id, o.date_id
