WITH sales AS (
    SELECT store_id, year, fiscal_week, sum(quantity * unit_price) AS sales
    FROM fact_transactions JOIN dim_date USING (date_id) GROUP BY ALL
), labour AS (
    SELECT store_id, year, fiscal_week, sum(total_labour_cost) AS cost, sum(hours_worked) AS hours
    FROM fact_labour JOIN dim_date USING (date_id) GROUP BY ALL
)
-- Quotients are taken between whole numbers, so that a tie is exact and rounds away from zero.
SELECT store_id, fiscal_week, year, store_name, region,
       sales::DOUBLE AS net_sales, cost::DOUBLE AS labour_cost,
       round(cost * 1000000 / nullif(sales * 100, 0)) / 100 + 0 AS labour_cost_pct,
       hours::DOUBLE AS hours_worked,
       round(sales * 1000 / nullif(hours * 10, 0)) / 100 + 0 AS sales_per_hour,
       CASE WHEN sign(sales) * (cost - 0.14 * sales) > 0 THEN 'OVERSPEND'
            WHEN sign(sales) * (cost - 0.08 * sales) < 0 THEN 'UNDERSTAFFED'
            ELSE 'ON_TARGET' END AS labour_status
FROM sales JOIN labour USING (store_id, year, fiscal_week) JOIN dim_store USING (store_id)
