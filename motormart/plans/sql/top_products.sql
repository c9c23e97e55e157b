-- The ten products with the highest net revenue; ties go to the smaller product id.
SELECT rank, product_id, net_revenue, units_sold
FROM (
  SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
         product_id, net_revenue, units_sold
  FROM (
    SELECT product_id,
           CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue,
           CAST(sum(units_sold) AS BIGINT) AS units_sold
    FROM product_sales_fact
    WHERE product_id IS NOT NULL
    GROUP BY product_id
  )
)
WHERE rank <= 10
