-- Orders whose non-NULL status is outside the accepted list.
SELECT order_id, status
FROM orders_fact
WHERE status IS NOT NULL
  AND status NOT IN ('CREATED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
