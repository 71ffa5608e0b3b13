SELECT fiscal_week, year, store_id, store_name, region, loss::DOUBLE AS shrinkage_value,
       total / weeks AS rolling_avg_12w, deviation AS rolling_stddev_12w, weeks AS weeks_of_history
FROM {{_rolling_scores}}
