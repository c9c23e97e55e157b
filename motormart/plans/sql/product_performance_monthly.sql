-- Monthly units, revenue and orders per product over rows with a valid date key.
SELECT CAST(date_trunc('month', try_strptime(date_id, '%Y%m%d')) AS DATE) AS month,
       product_id,
       CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(cancelled_revenue) AS DECIMAL(28, 2)) AS cancelled_revenue,
       CAST(sum(order_count) AS BIGINT) AS order_count
FROM product_sales_fact
WHERE try_strptime(date_id, '%Y%m%d') IS NOT NULL
GROUP BY 1, 2
