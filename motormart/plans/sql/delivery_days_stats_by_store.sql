-- Delivery-day statistics per store over orders with delivery data.
SELECT store_id,
       count(delivery_days) AS delivered,
       avg(delivery_days) AS mean_delivery_days,
       max(delivery_days) AS max_delivery_days
FROM orders_fact
GROUP BY store_id
