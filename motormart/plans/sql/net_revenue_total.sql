-- Revenue totals over the whole order fact.
SELECT CAST(sum(net_order_revenue) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(cancelled_order_value) AS DECIMAL(28, 2)) AS cancelled_revenue,
       CAST(sum(gross_order_value) AS DECIMAL(28, 2)) AS gross_revenue,
       count(*) AS order_count
FROM orders_fact
