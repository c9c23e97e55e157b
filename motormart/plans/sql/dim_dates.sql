-- The supplied calendar with renamed columns, a season label and the build's load stamp.
SELECT date_id, date AS full_date, year, quarter, month, month_name, week AS week_of_year,
       day, day_name, is_winter, is_summer,
       CASE WHEN is_winter THEN 'Winter' WHEN is_summer THEN 'Summer' ELSE 'Other' END AS season,
       TIMESTAMP '2026-02-01 00:00:00' AS loaded_at
FROM calendar_dates
