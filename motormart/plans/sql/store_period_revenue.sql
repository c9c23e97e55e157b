-- Daily net revenue of store ST101 from 2025-01-01 to 2025-01-31, both days included.
SELECT store_id, full_date, net_revenue
FROM store_sales_fact
WHERE store_id = 'ST101' AND full_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
