WITH expected AS (
    SELECT date_id FROM {{_days}} WHERE NOT is_weekend AND full_date <= DATE '2024-12-31'
), stores AS (
    SELECT store_id, store_name, count(DISTINCT date_id) AS days_with_transactions,
           (SELECT count(*) FROM expected) AS total_trading_days
    FROM dim_store
    LEFT JOIN (SELECT * FROM fact_transactions JOIN expected USING (date_id)) USING (store_id)
    GROUP BY store_id, store_name
)
SELECT *, round(1000 * days_with_transactions / nullif(total_trading_days, 0)) / 10 AS coverage_pct,
       coalesce(coverage_pct < 90, false) AS needs_investigation
FROM stores
