SELECT labour_id, store_id, date_id, round(hours_worked * hourly_rate, 2)::DOUBLE AS computed_cost,
       if(hours_worked < 8, 1, floor(hours_worked / 8))::INT AS computed_headcount,
       (total_labour_cost - round(hours_worked * hourly_rate, 2))::DOUBLE AS cost_difference
FROM fact_labour
