-- Product versions whose margin differs from the previous version's, with the change.
SELECT product_id, valid_from AS changed_at, old_margin, margin AS new_margin,
       CAST(margin - old_margin AS DECIMAL(6, 4)) AS delta
FROM (
  SELECT product_id, valid_from, margin,
         lag(margin) OVER w AS old_margin,
         row_number() OVER w AS n
  FROM products_snapshot
  WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
)
WHERE n > 1 AND old_margin IS DISTINCT FROM margin
