SELECT fiscal_week, year, store_id, store_name, region, loss::DOUBLE AS shrinkage_value,
       units::BIGINT AS shrinkage_units, incidents AS incident_count
FROM {{_weekly_loss}}
