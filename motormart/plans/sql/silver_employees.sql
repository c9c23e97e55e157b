-- Silver employee assignments: cleaned, the latest landing per employee_id and effective_from wins
-- (NULL counts as a value), ties to the greater remaining row (NULL lowest).
WITH cleaned AS (
    SELECT
        nullif(trim(employee_id), '') AS employee_id,
        nullif(trim(store_id), '') AS store_id,
        nullif(trim(role), '') AS role,
        CASE WHEN regexp_full_match(trim(salary), '[+-]?[0-9]+(\.[0-9]{1,2})?')
            THEN try_cast(trim(salary) AS DECIMAL(12, 2)) END AS salary,
        CASE WHEN regexp_full_match(trim(effective_from), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(try_strptime(trim(effective_from), '%Y-%m-%d') AS DATE) END AS effective_from,
        CASE WHEN regexp_full_match(trim(effective_to), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(try_strptime(trim(effective_to), '%Y-%m-%d') AS DATE) END AS effective_to,
        CASE lower(trim(is_current)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_current,
        landed_at
    FROM raw_employees
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY employee_id, effective_from
        ORDER BY landed_at DESC, store_id DESC NULLS LAST, role DESC NULLS LAST, salary DESC NULLS LAST,
                 effective_to DESC NULLS LAST, is_current DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT employee_id, store_id, role, salary, effective_from, effective_to, is_current
FROM ranked
WHERE rn = 1
