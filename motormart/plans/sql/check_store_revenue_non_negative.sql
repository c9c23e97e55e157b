-- Store-days with negative net revenue.
SELECT store_id, full_date, net_revenue
FROM store_sales_fact
WHERE net_revenue < 0
