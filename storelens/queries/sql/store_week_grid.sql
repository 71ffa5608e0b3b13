WITH weeks AS (
    SELECT year, fiscal_week, min(date_id) AS anchor_date_id, count(*) AS calendar_days,
           count(*) FILTER (NOT is_weekend AND NOT is_bank_holiday) AS trading_days
    FROM {{_days}} GROUP BY ALL
), grid AS (
    SELECT unnest((SELECT list(store_id) FROM dim_store)) AS store_id, * FROM weeks
)
SELECT grid.*, coalesce(lines, 0) AS line_count, coalesce(sales, 0)::DOUBLE AS net_sales
FROM grid LEFT JOIN {{_weekly_ledger}} USING (store_id, year, fiscal_week)
