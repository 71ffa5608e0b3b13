SELECT report, label, count(*) AS result_rows, sum(loss::DECIMAL(18, 2))::DOUBLE AS shrinkage_gbp
FROM (
    SELECT 'rolling_zscore_alerts' AS report, alert_level AS label, this_week_gbp AS loss
    FROM {{rolling_zscore_alerts}}
    UNION ALL
    SELECT 'shrinkage_by_cause', 'ALL', total_shrinkage_gbp FROM {{shrinkage_by_cause}}
    UNION ALL
    SELECT 'shrinkage_pct_of_sales', benchmark_status, shrinkage_gbp FROM {{shrinkage_pct_of_sales}}
)
GROUP BY ALL
