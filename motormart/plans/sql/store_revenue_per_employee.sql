-- Current headcount and salary cost per store beside its 2025 net revenue.
WITH staff AS (
  SELECT store_id, count(*) AS headcount, CAST(sum(salary) AS DECIMAL(28, 2)) AS salary_cost
  FROM dim_employees
  WHERE store_id IS NOT NULL
  GROUP BY store_id
),
sales AS (
  SELECT store_id, CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue_2025
  FROM store_sales_fact
  WHERE store_id IS NOT NULL AND full_date >= DATE '2025-01-01' AND full_date <= DATE '2025-12-31'
  GROUP BY store_id
)
SELECT coalesce(st.store_id, sa.store_id) AS store_id,
       coalesce(st.headcount, 0) AS headcount,
       st.salary_cost,
       sa.net_revenue_2025,
       CASE WHEN coalesce(st.headcount, 0) = 0 OR sa.net_revenue_2025 IS NULL THEN NULL
            ELSE CAST(sa.net_revenue_2025 AS DOUBLE) / CAST(st.headcount AS DOUBLE) END AS revenue_per_employee
FROM staff st
FULL OUTER JOIN sales sa ON st.store_id = sa.store_id
