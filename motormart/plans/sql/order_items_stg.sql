-- Staging order lines with line revenue = quantity x unit price.
SELECT order_item_id, order_id, product_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(28, 2)) AS line_revenue
FROM silver_order_items
