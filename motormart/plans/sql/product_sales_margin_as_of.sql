-- Each product-day with every product version in force that day (both ends
-- inclusive, open versions ended on 2026-01-01), giving the margin then.
SELECT p.product_id, p.date_id, d.product_version_key, d.category, d.margin, p.net_revenue
FROM product_sales_fact p
JOIN dim_products d
  ON p.product_id = d.product_id
 AND d.valid_from <= try_strptime(p.date_id, '%Y%m%d')
 AND try_strptime(p.date_id, '%Y%m%d') <= coalesce(d.valid_to, TIMESTAMP '2026-01-01 00:00:00')
