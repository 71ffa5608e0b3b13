WITH judged AS (
    SELECT *, strftime(shift_date, '%Y%m%d')::BIGINT AS day_key,
           CASE WHEN store_id IS NULL OR shift_date IS NULL OR total_labour_cost IS NULL
                    THEN 'NULL_VALUE'
                WHEN store_id NOT IN (SELECT store_id FROM bronze_store)
                    OR day_key NOT IN (SELECT date_id FROM dim_date) THEN 'ORPHAN'
                WHEN total_labour_cost < 0 THEN 'INVALID' END AS failure
    FROM bronze_labour
)
SELECT store_id, day_key AS date_id, contracted_hours::DOUBLE AS hours_scheduled,
       actual_hours::DOUBLE AS hours_worked, hourly_rate::DOUBLE AS hourly_rate,
       total_labour_cost::DOUBLE AS total_labour_cost,
       coalesce(failure, if(row_number() OVER store_day > 1, 'DUPLICATE', 'OK')) AS data_quality_flag
FROM judged
WINDOW store_day AS (
    PARTITION BY store_id, day_key, failure
    ORDER BY total_labour_cost DESC, actual_hours DESC, contracted_hours DESC, hourly_rate DESC
)
