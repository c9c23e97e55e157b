-- The ten stores with the highest net revenue; ties go to the smaller store id.
SELECT rank, store_id, net_revenue
FROM (
  SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, store_id) AS INTEGER) AS rank,
         store_id, net_revenue
  FROM (
    SELECT store_id, CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue
    FROM store_sales_fact
    WHERE store_id IS NOT NULL
    GROUP BY store_id
  )
)
WHERE rank <= 10
