WITH winners AS (
    SELECT DISTINCT ON (store_id, shift_date) *, strftime(shift_date, '%Y%m%d')::BIGINT AS date_id
    FROM bronze_labour
    WHERE store_id IS NOT NULL AND shift_date IS NOT NULL
    ORDER BY total_labour_cost DESC, actual_hours DESC, contracted_hours DESC, hourly_rate DESC
)
SELECT labour_id, store_id, date_id, hours_scheduled::DOUBLE AS hours_scheduled,
       hours_worked::DOUBLE AS hours_worked, hourly_rate::DOUBLE AS hourly_rate,
       total_labour_cost::DOUBLE AS total_labour_cost, 'KEPT' AS action
FROM fact_labour ANTI JOIN winners USING (store_id, date_id)
UNION ALL
SELECT NULL, store_id, date_id, contracted_hours, actual_hours, hourly_rate, total_labour_cost,
       if(EXISTS (FROM fact_labour l WHERE l.store_id = w.store_id AND l.date_id = w.date_id),
          'UPDATED', 'INSERTED')
FROM winners w
