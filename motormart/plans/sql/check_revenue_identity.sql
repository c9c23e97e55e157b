-- Orders breaking gross = net + cancelled (NULL-safe), else having both parts non-zero.
SELECT order_id, gross_order_value, net_order_revenue, cancelled_order_value,
       CASE WHEN gross_order_value IS DISTINCT FROM net_order_revenue + cancelled_order_value
            THEN 'identity' ELSE 'both_parts' END AS reason
FROM orders_fact
WHERE gross_order_value IS DISTINCT FROM net_order_revenue + cancelled_order_value
   OR (net_order_revenue <> 0 AND cancelled_order_value <> 0)
