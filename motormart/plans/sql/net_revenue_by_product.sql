-- Revenue parts, units and selling days per product over the product-day fact.
SELECT product_id,
       CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(gross_revenue) AS DECIMAL(28, 2)) AS gross_revenue,
       CAST(sum(cancelled_revenue) AS DECIMAL(28, 2)) AS cancelled_revenue,
       CAST(sum(units_sold) AS BIGINT) AS units_sold,
       count(*) AS selling_days
FROM product_sales_fact
GROUP BY product_id
