-- Orders with a negative gross value.
SELECT order_id, gross_order_value
FROM orders_fact
WHERE gross_order_value < 0
