WITH incidents AS (
    SELECT store_id, date_id, shrinkage_value FROM fact_shrinkage
    UNION ALL
    SELECT store_id, strftime(shrinkage_date, '%Y%m%d')::BIGINT, shrinkage_value
    FROM bronze_shrinkage
), sales AS (
    SELECT store_id, year, fiscal_week, sum(net_sales::DECIMAL(18, 2)) AS sales
    FROM {{transactions_merge}} JOIN {{_days}} USING (date_id) GROUP BY ALL
), labour AS (
    SELECT store_id, year, fiscal_week, sum(total_labour_cost::DECIMAL(10, 2)) AS cost
    FROM {{labour_upsert}} JOIN {{_days}} USING (date_id) GROUP BY ALL
), losses AS (
    SELECT store_id, year, fiscal_week, sum(shrinkage_value) AS loss
    FROM incidents JOIN {{_days}} USING (date_id) GROUP BY ALL
)
SELECT store_id, year, fiscal_week, sales::DOUBLE AS net_sales, cost::DOUBLE AS labour_cost,
       loss::DOUBLE AS shrinkage_gbp,
       round(cost * 1000000 / nullif(sales * 100, 0)) / 100 + 0 AS labour_cost_pct,
       CASE WHEN sign(sales) * (cost - 0.14 * sales) > 0 THEN 'OVERSPEND'
            WHEN sign(sales) * (cost - 0.08 * sales) < 0 THEN 'UNDERSTAFFED'
            ELSE 'ON_TARGET' END AS labour_status
FROM sales JOIN labour USING (store_id, year, fiscal_week)
LEFT JOIN losses USING (store_id, year, fiscal_week)
WHERE store_id IN (SELECT store_id FROM dim_store UNION SELECT store_id FROM bronze_store)
