-- Monthly net revenue over a gap-free month span, with the change from the
-- previous month, the value cancellation rate and the on-time rate.
WITH by_month AS (
  SELECT CAST(date_trunc('month', full_date) AS DATE) AS month,
         sum(net_order_revenue) AS net,
         sum(cancelled_order_value) AS cancelled,
         sum(gross_order_value) AS gross,
         count(*) AS orders,
         count(*) FILTER (WHERE sla_status = 'on_time') AS on_time
  FROM orders_fact
  WHERE full_date IS NOT NULL
  GROUP BY 1
),
span AS (
  SELECT CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM by_month
),
filled AS (
  SELECT s.month, CAST(CASE WHEN b.orders IS NULL THEN 0 ELSE b.net END AS DECIMAL(28, 2)) AS net_revenue,
         b.cancelled, b.gross, b.orders, b.on_time
  FROM span s LEFT JOIN by_month b ON s.month = b.month
)
SELECT month, net_revenue,
       CAST(lag(net_revenue) OVER (ORDER BY month) AS DECIMAL(28, 2)) AS prev_net_revenue,
       CAST(net_revenue - lag(net_revenue) OVER (ORDER BY month) AS DECIMAL(28, 2)) AS net_change,
       CASE WHEN gross IS NULL OR gross = 0 THEN NULL
            ELSE CAST(cancelled AS DOUBLE) / CAST(gross AS DOUBLE) END AS cancellation_rate,
       CASE WHEN orders IS NULL OR orders = 0 THEN NULL
            ELSE CAST(on_time AS DOUBLE) / CAST(orders AS DOUBLE) END AS on_time_rate
FROM filled
