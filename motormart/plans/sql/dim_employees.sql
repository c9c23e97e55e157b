-- Employee assignments flagged current.
SELECT employee_id, store_id, role, salary
FROM employees
WHERE is_current
