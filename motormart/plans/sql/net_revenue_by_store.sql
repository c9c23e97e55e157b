-- Net revenue, orders and selling days per store over the store-day fact.
SELECT store_id,
       CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       count(*) AS active_days
FROM store_sales_fact
GROUP BY store_id
