-- Net revenue by the customer region in force on the order day, at most one
-- version per order (validity from inclusive, to exclusive).
SELECT c.derived_region,
       CAST(sum(o.net_order_revenue) AS DECIMAL(28, 2)) AS net_revenue,
       count(*) AS order_count
FROM orders_fact o
JOIN dim_customers c
  ON o.customer_id = c.customer_id
 AND c.valid_from <= CAST(o.full_date AS TIMESTAMP)
 AND (c.valid_to IS NULL OR CAST(o.full_date AS TIMESTAMP) < c.valid_to)
GROUP BY c.derived_region
