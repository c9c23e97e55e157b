-- Orders whose gross value and net revenue are both exactly zero.
SELECT order_id, gross_order_value, net_order_revenue
FROM orders_fact
WHERE gross_order_value = 0 AND net_order_revenue = 0
