-- Orders per cleaned status within each order month, with the status's share of the month.
SELECT month, status, orders,
       CAST(orders AS DOUBLE) / CAST(sum(orders) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, count(*) AS orders
  FROM silver_orders
  WHERE order_date IS NOT NULL
  GROUP BY 1, 2
)
