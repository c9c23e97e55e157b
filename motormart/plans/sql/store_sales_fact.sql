-- Store-day fact over the order fact.
SELECT store_id, full_date,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(net_order_revenue) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(cancelled_order_value) AS DECIMAL(28, 2)) AS cancelled_revenue,
       CAST(sum(gross_order_value) AS DECIMAL(28, 2)) AS gross_revenue,
       CAST(sum(net_order_revenue) AS DOUBLE) / count(net_order_revenue) AS avg_order_value,
       count(*) FILTER (WHERE cancelled_flag = 1) AS cancelled_orders,
       TIMESTAMP '2026-02-01 00:00:00' AS loaded_at
FROM orders_fact
GROUP BY store_id, full_date
