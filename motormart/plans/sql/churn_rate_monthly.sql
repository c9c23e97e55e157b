-- Share of the previous month's active customers (an order not cancelled) who
-- are not active this month, from the second to the last active month.
WITH active AS (
  SELECT DISTINCT customer_id,
         CAST(date_trunc('month', try_strptime(date_id, '%Y%m%d')) AS DATE) AS month
  FROM customer_revenue_fact
  WHERE customer_id IS NOT NULL AND order_count > cancelled_orders
    AND try_strptime(date_id, '%Y%m%d') IS NOT NULL
),
span AS (
  SELECT CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP) + INTERVAL 1 MONTH,
                                     CAST(max(month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM active
),
previous AS (
  SELECT s.month, p.customer_id,
         EXISTS (SELECT 1 FROM active c WHERE c.customer_id = p.customer_id AND c.month = s.month) AS stayed
  FROM span s
  JOIN active p ON p.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)
)
SELECT s.month,
       count(p.customer_id) AS prev_active,
       count(p.customer_id) FILTER (WHERE NOT p.stayed) AS churned,
       CASE WHEN count(p.customer_id) = 0 THEN NULL
            ELSE CAST(count(p.customer_id) FILTER (WHERE NOT p.stayed) AS DOUBLE)
                 / CAST(count(p.customer_id) AS DOUBLE) END AS churn_rate
FROM span s
LEFT JOIN previous p ON s.month = p.month
GROUP BY s.month
