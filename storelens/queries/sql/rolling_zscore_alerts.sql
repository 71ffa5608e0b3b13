SELECT store_id, fiscal_week, year, store_name, region, loss::DOUBLE AS this_week_gbp,
       round(total * 100 / weeks) / 100 + 0 AS normal_gbp,
       (loss * 100 - round(total * 100 / weeks)) / 100 AS variance_vs_baseline_gbp,
       z::DOUBLE AS z_score, weeks AS baseline_weeks,
       CASE WHEN z >= 3 THEN 'CRITICAL' WHEN z >= 2.5 THEN 'HIGH' WHEN z >= 2 THEN 'ELEVATED'
            ELSE 'UNUSUALLY_LOW' END AS alert_level
FROM {{_rolling_scores}}
WHERE abs(z) >= 2
