WITH sales AS (
    SELECT store_id, year, fiscal_week, sum(quantity * unit_price::DECIMAL(8, 2)) AS sales
    FROM {{silver_transactions}}
    JOIN {{_days}} ON date_id = strftime(transaction_date, '%Y%m%d')::BIGINT
    WHERE data_quality_flag = 'OK' GROUP BY ALL
), labour AS (
    SELECT store_id, year, fiscal_week, sum(total_labour_cost::DECIMAL(10, 2)) AS cost
    FROM {{silver_labour}} JOIN {{_days}} USING (date_id)
    WHERE data_quality_flag = 'OK' GROUP BY ALL
), losses AS (
    SELECT store_id, year, d.fiscal_week, sum(shrinkage_value) AS loss
    FROM bronze_shrinkage JOIN {{_days}} d ON date_id = strftime(shrinkage_date, '%Y%m%d')::BIGINT
    GROUP BY ALL
)
SELECT store_id, year, fiscal_week, sales::DOUBLE AS net_sales, cost::DOUBLE AS labour_cost,
       loss::DOUBLE AS shrinkage_gbp,
       round(cost * 1000000 / nullif(sales * 100, 0)) / 100 AS labour_cost_pct,
       CASE WHEN cost > 0.14 * sales THEN 'OVERSPEND' WHEN cost < 0.08 * sales THEN 'UNDERSTAFFED'
            ELSE 'ON_TARGET' END AS labour_status
FROM sales JOIN labour USING (store_id, year, fiscal_week)
LEFT JOIN losses USING (store_id, year, fiscal_week)
