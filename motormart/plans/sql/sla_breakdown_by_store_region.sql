-- On-time and breach rates by the store region in force on the order day
-- (validity from inclusive, to exclusive), over all matched orders.
SELECT region, orders, on_time, breached,
       CAST(on_time AS DOUBLE) / CAST(orders AS DOUBLE) AS on_time_rate,
       CAST(breached AS DOUBLE) / CAST(orders AS DOUBLE) AS breach_rate
FROM (
  SELECT s.region,
         count(*) AS orders,
         count(*) FILTER (WHERE o.sla_status = 'on_time') AS on_time,
         count(*) FILTER (WHERE o.sla_status = 'breached') AS breached
  FROM orders_fact o
  JOIN dim_store s
    ON o.store_id = s.store_id
   AND s.valid_from <= CAST(o.full_date AS TIMESTAMP)
   AND (s.valid_to IS NULL OR CAST(o.full_date AS TIMESTAMP) < s.valid_to)
  GROUP BY s.region
)
