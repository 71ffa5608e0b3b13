WITH loads AS (
    SELECT DISTINCT store_id, load_timestamp, TIMESTAMP '2025-05-31 23:59:59' AS clock
    FROM bronze_transactions WHERE store_id IS NOT NULL AND load_timestamp <= clock
)
SELECT store_id, load_timestamp AS silent_since,
       lead(load_timestamp) OVER (PARTITION BY store_id ORDER BY load_timestamp) AS resumed_at,
       date_sub('hour', silent_since, coalesce(resumed_at, clock)) AS silent_hours
FROM loads
QUALIFY silent_hours >= 48
