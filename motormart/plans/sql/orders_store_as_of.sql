-- Each order with every store version whose validity, ended on 2026-01-01 when
-- open, includes the order day at midnight: both ends inclusive.
SELECT o.order_id, o.full_date, o.store_id, s.store_version_key, s.store_name, s.region,
       o.net_order_revenue
FROM orders_fact o
JOIN dim_store s
  ON o.store_id = s.store_id
 AND s.valid_from <= CAST(o.full_date AS TIMESTAMP)
 AND CAST(o.full_date AS TIMESTAMP) <= coalesce(s.valid_to, TIMESTAMP '2026-01-01 00:00:00')
