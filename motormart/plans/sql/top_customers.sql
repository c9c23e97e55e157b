-- The ten customers with the highest lifetime net revenue; ties go to the smaller customer id.
SELECT rank, customer_id, lifetime_net_revenue, order_count
FROM (
  SELECT CAST(row_number() OVER (ORDER BY lifetime_net_revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
         customer_id, lifetime_net_revenue, order_count
  FROM customer_ltv
  WHERE customer_id IS NOT NULL
)
WHERE rank <= 10
