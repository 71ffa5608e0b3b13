SELECT *, round(1000 * days_with_transactions / nullif(total_trading_days, 0)) / 10 AS coverage_pct
FROM (
    SELECT store_id, store_name, count(DISTINCT date_id) AS days_with_transactions,
           (SELECT count(*) FROM dim_date WHERE NOT is_weekend) AS total_trading_days
    FROM dim_store LEFT JOIN fact_transactions USING (store_id)
    GROUP BY store_id, store_name
)
