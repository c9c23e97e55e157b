-- Customer-day fact over the order fact; no gross column.
SELECT customer_id, date_id,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(net_order_revenue) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(net_order_revenue) AS DOUBLE) / count(net_order_revenue) AS avg_order_value,
       CAST(sum(cancelled_order_value) AS DECIMAL(28, 2)) AS cancelled_revenue,
       count(*) FILTER (WHERE cancelled_flag = 1) AS cancelled_orders,
       TIMESTAMP '2026-02-01 00:00:00' AS loaded_at
FROM orders_fact
GROUP BY customer_id, date_id
