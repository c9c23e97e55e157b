-- Lifetime net revenue, orders and first and last order day per customer.
SELECT customer_id,
       CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS lifetime_net_revenue,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       min(date_id) AS first_date_id,
       max(date_id) AS last_date_id
FROM customer_revenue_fact
GROUP BY customer_id
