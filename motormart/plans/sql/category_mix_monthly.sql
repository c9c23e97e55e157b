-- Each category's share of the month's net revenue, by the category each
-- product had on the sale day (validity from inclusive, to exclusive).
WITH by_category AS (
  SELECT CAST(date_trunc('month', try_strptime(p.date_id, '%Y%m%d')) AS DATE) AS month,
         d.category,
         CAST(sum(p.net_revenue) AS DECIMAL(28, 2)) AS net_revenue
  FROM product_sales_fact p
  JOIN dim_products d
    ON p.product_id = d.product_id
   AND d.valid_from <= try_strptime(p.date_id, '%Y%m%d')
   AND (d.valid_to IS NULL OR try_strptime(p.date_id, '%Y%m%d') < d.valid_to)
  GROUP BY 1, 2
)
SELECT month, category, net_revenue,
       CASE WHEN sum(net_revenue) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(net_revenue AS DOUBLE)
                 / CAST(sum(net_revenue) OVER (PARTITION BY month) AS DOUBLE) END AS month_share
FROM by_category
