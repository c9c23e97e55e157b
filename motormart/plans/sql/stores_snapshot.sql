-- Store history by brute force: after every landed stores file (one run per
-- landed_at), take Silver as it then stands (latest landing wins, ties to the
-- greater row) and open a version at the run wherever name, region or country
-- differs, NULL-safe, from the key's state after the previous run.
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
runs AS (
    SELECT DISTINCT landed_at AS run FROM raw_stores
),
seen AS (
    SELECT r.run, c.*, row_number() OVER (
        PARTITION BY r.run, c.store_id
        ORDER BY c.landed_at DESC, c.store_name DESC NULLS LAST, c.region DESC NULLS LAST,
                 c.country DESC NULLS LAST, c.opened_date DESC NULLS LAST
    ) AS rn
    FROM runs r
    JOIN cleaned c ON c.landed_at <= r.run
    WHERE c.store_id IS NOT NULL
),
state AS (
    SELECT *,
           lag(store_name) OVER w AS prev_name,
           lag(region) OVER w AS prev_region,
           lag(country) OVER w AS prev_country,
           row_number() OVER w AS k
    FROM seen
    WHERE rn = 1
    WINDOW w AS (PARTITION BY store_id ORDER BY run)
),
opened AS (
    SELECT * FROM state
    WHERE k = 1
       OR store_name IS DISTINCT FROM prev_name
       OR region IS DISTINCT FROM prev_region
       OR country IS DISTINCT FROM prev_country
)
SELECT md5(store_id || '|' || CAST(epoch_us(run) AS VARCHAR)) AS store_version_key,
       store_id, store_name, region, country, opened_date,
       run AS valid_from,
       lead(run) OVER (PARTITION BY store_id ORDER BY run) AS valid_to,
       run AS updated_at
FROM opened
