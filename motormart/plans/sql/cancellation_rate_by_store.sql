-- Value cancellation rate per store: a ratio of sums, NULL on a zero or missing gross.
SELECT store_id, cancelled_revenue, gross_revenue,
       CASE WHEN gross_revenue = 0 THEN NULL
            ELSE CAST(cancelled_revenue AS DOUBLE) / CAST(gross_revenue AS DOUBLE) END AS cancellation_rate
FROM (
  SELECT store_id,
         CAST(sum(cancelled_revenue) AS DECIMAL(28, 2)) AS cancelled_revenue,
         CAST(sum(gross_revenue) AS DECIMAL(28, 2)) AS gross_revenue
  FROM store_sales_fact
  GROUP BY store_id
)
