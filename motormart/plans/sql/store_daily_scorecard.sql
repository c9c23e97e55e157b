-- One row per store and day with orders: revenue, cancellations, delivery status counts and speed.
SELECT store_id, full_date,
       count(*) AS orders,
       CAST(sum(net_order_revenue) AS DECIMAL(28, 2)) AS net_revenue,
       count(*) FILTER (WHERE cancelled_flag = 1) AS cancelled_orders,
       count(*) FILTER (WHERE sla_status = 'on_time') AS on_time,
       count(*) FILTER (WHERE sla_status = 'breached') AS breached,
       CAST(count(*) FILTER (WHERE sla_status = 'on_time') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS on_time_rate,
       avg(CAST(delivery_days AS DOUBLE)) AS mean_delivery_days
FROM orders_fact
GROUP BY store_id, full_date
