-- The five products with the highest net revenue in each calendar year and season.
SELECT year, season, rank, product_id, net_revenue
FROM (
  SELECT year, season, product_id, net_revenue,
         CAST(row_number() OVER (PARTITION BY year, season
                                 ORDER BY net_revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank
  FROM (
    SELECT d.year, d.season, p.product_id, CAST(sum(p.net_revenue) AS DECIMAL(28, 2)) AS net_revenue
    FROM product_sales_fact p
    JOIN dim_dates d ON p.date_id = d.date_id
    GROUP BY 1, 2, 3
  )
)
WHERE rank <= 5
