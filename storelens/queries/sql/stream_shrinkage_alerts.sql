SELECT store_id, year, fiscal_week, this_week_gbp, normal_gbp, z_score, baseline_weeks, alert_level
FROM {{rolling_zscore_alerts}}
