-- Store-month net revenue beside the supplied target, on either side of a full outer join.
WITH sales AS (
  SELECT store_id, CAST(date_trunc('month', full_date) AS DATE) AS month, sum(net_revenue) AS net, true AS sold
  FROM store_sales_fact
  GROUP BY 1, 2
)
SELECT coalesce(s.store_id, t.store_id) AS store_id,
       coalesce(s.month, t.month) AS month,
       CAST(CASE WHEN s.sold THEN s.net ELSE 0 END AS DECIMAL(28, 2)) AS net_revenue,
       t.target,
       CAST(CASE WHEN s.sold THEN s.net ELSE 0 END - t.target AS DECIMAL(28, 2)) AS variance,
       CASE WHEN t.target IS NULL OR t.target = 0 THEN NULL
            ELSE CAST(CASE WHEN s.sold THEN s.net ELSE 0 END AS DOUBLE) / CAST(t.target AS DOUBLE) END AS attainment
FROM sales s
FULL OUTER JOIN store_targets t ON s.store_id = t.store_id AND s.month = t.month
