-- Orders left out of the order fact, with the reason.
SELECT order_id, 'no_lines' AS reason, store_id, status, date_id
FROM orders_stg o
WHERE NOT EXISTS (SELECT 1 FROM order_items_stg i WHERE i.order_id = o.order_id)
UNION ALL
SELECT order_id, 'no_calendar_date' AS reason, store_id, status, date_id
FROM orders_stg o
WHERE o.date_id IS NULL OR NOT EXISTS (SELECT 1 FROM calendar_dates d WHERE d.date_id = o.date_id)
