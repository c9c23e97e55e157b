-- Silver stores: cleaned, the latest landing per store_id wins, ties to the greater row.
WITH cleaned AS (
    SELECT
        nullif(trim(store_id), '') AS store_id,
        nullif(trim(store_name), '') AS store_name,
        nullif(trim(region), '') AS region,
        nullif(trim(country), '') AS country,
        CASE WHEN regexp_full_match(trim(opened_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(try_strptime(trim(opened_date), '%Y-%m-%d') AS DATE) END AS opened_date,
        landed_at
    FROM raw_stores
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY store_id
        ORDER BY landed_at DESC, store_name DESC NULLS LAST, region DESC NULLS LAST,
                 country DESC NULLS LAST, opened_date DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT store_id, store_name, region, country, opened_date
FROM ranked
WHERE rn = 1
