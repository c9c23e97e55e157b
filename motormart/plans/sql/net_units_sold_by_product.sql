-- All units and units of orders with flag 0, per product.
SELECT i.product_id,
       CAST(sum(i.quantity) AS BIGINT) AS total_units,
       CAST(sum(CASE WHEN o.cancelled_flag = 0 THEN i.quantity ELSE 0 END) AS BIGINT) AS net_units
FROM order_items_stg i
JOIN orders_stg o ON i.order_id = o.order_id
GROUP BY i.product_id
