-- Staging orders: the order timestamp replaced by its yyyyMMdd date key.
SELECT order_id, customer_id, store_id, strftime(order_date, '%Y%m%d') AS date_id, status, region,
       delivery_days, sla_status, cancelled_flag, processed_at
FROM silver_orders
