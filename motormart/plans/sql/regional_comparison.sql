-- Each store's net revenue in each region it had on its sales days, with its
-- rank in and share of that region.
WITH by_store AS (
  SELECT d.region, f.store_id, CAST(sum(f.net_revenue) AS DECIMAL(28, 2)) AS net_revenue
  FROM store_sales_fact f
  JOIN dim_store d
    ON f.store_id = d.store_id
   AND d.valid_from <= CAST(f.full_date AS TIMESTAMP)
   AND (d.valid_to IS NULL OR CAST(f.full_date AS TIMESTAMP) < d.valid_to)
  GROUP BY d.region, f.store_id
)
SELECT region, store_id, net_revenue,
       CAST(rank() OVER (PARTITION BY region ORDER BY net_revenue DESC) AS INTEGER) AS region_rank,
       CASE WHEN sum(net_revenue) OVER (PARTITION BY region) = 0 THEN NULL
            ELSE CAST(net_revenue AS DOUBLE)
                 / CAST(sum(net_revenue) OVER (PARTITION BY region) AS DOUBLE) END AS region_share
FROM by_store
