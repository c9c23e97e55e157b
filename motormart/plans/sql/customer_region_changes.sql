-- Customer versions whose derived region differs from the previous version's.
SELECT customer_id, valid_from AS changed_at, old_region, derived_region AS new_region,
       old_city, city AS new_city
FROM (
  SELECT customer_id, valid_from, derived_region, city,
         lag(derived_region) OVER w AS old_region,
         lag(city) OVER w AS old_city,
         row_number() OVER w AS n
  FROM customers_snapshot
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
WHERE n > 1 AND old_region IS DISTINCT FROM derived_region
