-- On-time share per store over all orders, missing delivery status included.
SELECT store_id, orders, on_time,
       CAST(on_time AS DOUBLE) / CAST(orders AS DOUBLE) AS on_time_rate
FROM (
  SELECT store_id,
         count(*) AS orders,
         count(*) FILTER (WHERE sla_status = 'on_time') AS on_time
  FROM orders_fact
  GROUP BY store_id
)
