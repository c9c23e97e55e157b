-- Each order with every customer version whose validity, ended on 2026-01-01
-- when open, includes the order day at midnight: both ends inclusive.
SELECT o.order_id, o.full_date, o.customer_id, c.customer_version_key, c.city, c.derived_region,
       o.net_order_revenue
FROM orders_fact o
JOIN dim_customers c
  ON o.customer_id = c.customer_id
 AND c.valid_from <= CAST(o.full_date AS TIMESTAMP)
 AND CAST(o.full_date AS TIMESTAMP) <= coalesce(c.valid_to, TIMESTAMP '2026-01-01 00:00:00')
