-- Gross, cancelled and kept revenue per customer, and the cancelled share by value.
SELECT customer_id, gross_revenue, lost_revenue, net_revenue,
       CASE WHEN gross_revenue = 0 THEN NULL
            ELSE CAST(lost_revenue AS DOUBLE) / CAST(gross_revenue AS DOUBLE) END AS cancellation_rate
FROM (
  SELECT customer_id,
         CAST(sum(gross_order_value) AS DECIMAL(28,2)) AS gross_revenue,
         CAST(sum(cancelled_order_value) AS DECIMAL(28,2)) AS lost_revenue,
         CAST(sum(net_order_revenue) AS DECIMAL(28,2)) AS net_revenue
  FROM orders_fact
  GROUP BY customer_id
)
