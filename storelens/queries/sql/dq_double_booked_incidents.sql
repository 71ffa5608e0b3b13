SELECT date_id, store_id, product_id, shrinkage_value::DOUBLE AS shrinkage_value, shrinkage_units,
       cause_code, detected_by, min(shrinkage_id) AS first_id, max(shrinkage_id) AS last_id,
       count(*) AS bookings,
       (sum(shrinkage_value) - min(shrinkage_value))::DOUBLE AS overstated_gbp
FROM fact_shrinkage
WHERE store_id IS NOT NULL AND date_id IS NOT NULL AND shrinkage_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
