WITH earlier AS (
    SELECT store_id, store_name, region, store_format, store_size_sqft, open_date FROM dim_store
), changed AS (
    SELECT store_id, store_name, region, format, size_sqft, opening_date FROM bronze_store
    EXCEPT
    SELECT * FROM earlier
)
SELECT *, NULL::DATE AS valid_from,
       if(store_id IN (SELECT store_id FROM changed), DATE '2025-01-01', NULL) AS valid_to
FROM earlier
UNION ALL
SELECT *, DATE '2025-01-01', NULL FROM changed
