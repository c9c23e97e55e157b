-- Last day with an order not cancelled, days since it on 2026-01-01, and lapsed beyond 90 days.
WITH last_seen AS (
  SELECT customer_id,
         max(CASE WHEN order_count > cancelled_orders
                  THEN CAST(try_strptime(date_id, '%Y%m%d') AS DATE) END) AS last_active_date
  FROM customer_revenue_fact
  WHERE customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT customer_id, last_active_date,
       CAST(datediff('day', last_active_date, DATE '2026-01-01') AS INTEGER) AS days_since,
       coalesce(datediff('day', last_active_date, DATE '2026-01-01') > 90, true) AS lapsed
FROM last_seen
