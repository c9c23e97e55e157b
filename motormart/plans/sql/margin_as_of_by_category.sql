-- Margin earned per category, valuing each product-day's net revenue at the
-- margin of the one version in force that day (from inclusive, to exclusive).
WITH matched AS (
  SELECT d.category, p.net_revenue, d.margin
  FROM product_sales_fact p
  JOIN dim_products d
    ON p.product_id = d.product_id
   AND d.valid_from <= try_strptime(p.date_id, '%Y%m%d')
   AND (d.valid_to IS NULL OR try_strptime(p.date_id, '%Y%m%d') < d.valid_to)
)
SELECT category, net_revenue, margin_value,
       CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN NULL
            ELSE CAST(margin_value AS DOUBLE) / CAST(net_revenue AS DOUBLE) END AS margin_rate
FROM (
  SELECT category,
         CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue,
         CAST(sum(net_revenue * margin) AS DECIMAL(38, 6)) AS margin_value
  FROM matched
  GROUP BY category
)
