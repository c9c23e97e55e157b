-- Orders not cancelled per store, with their total and mean net value.
SELECT store_id,
       count(*) AS completed_orders,
       CAST(sum(net_order_revenue) AS DECIMAL(28, 2)) AS completed_value,
       avg(CAST(net_order_revenue AS DOUBLE)) AS avg_completed_value
FROM orders_fact
WHERE cancelled_flag = 0
GROUP BY store_id
