-- Gross, cancelled and net revenue per calendar day across stores.
SELECT full_date,
       CAST(sum(gross_revenue) AS DECIMAL(28, 2)) AS gross_revenue,
       CAST(sum(cancelled_revenue) AS DECIMAL(28, 2)) AS lost_revenue,
       CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue
FROM store_sales_fact
GROUP BY full_date
