-- Customers, net revenue and orders per acquisition channel; no channel is one NULL group.
SELECT ch.channel,
       count(DISTINCT f.customer_id) AS customers,
       CAST(sum(f.net_revenue) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(f.order_count) AS BIGINT) AS order_count
FROM customer_revenue_fact f
LEFT JOIN customer_channels ch ON f.customer_id = ch.customer_id
WHERE f.customer_id IS NOT NULL
GROUP BY ch.channel
