-- Count cancellation rate per customer: cancelled orders over orders.
SELECT customer_id, order_count, cancelled_orders,
       CASE WHEN order_count = 0 THEN NULL
            ELSE CAST(cancelled_orders AS DOUBLE) / CAST(order_count AS DOUBLE) END AS cancellation_rate
FROM (
  SELECT customer_id,
         CAST(sum(order_count) AS BIGINT) AS order_count,
         CAST(sum(cancelled_orders) AS BIGINT) AS cancelled_orders
  FROM customer_revenue_fact
  GROUP BY customer_id
)
