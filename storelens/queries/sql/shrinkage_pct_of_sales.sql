WITH sales AS (
    SELECT store_id, date_id, sum(quantity * unit_price) AS sales FROM fact_transactions GROUP BY ALL
), losses AS (
    SELECT store_id, date_id, sum(shrinkage_value) AS loss FROM fact_shrinkage GROUP BY ALL
)
SELECT store_id, date_id, store_name, region, fiscal_week, sales::DOUBLE AS net_sales,
       loss::DOUBLE AS shrinkage_gbp,
       round(loss * 10000000 / nullif(sales * 100, 0)) / 1000 + 0 AS shrinkage_pct,
       if(sign(sales) * (loss - 0.015 * sales) > 0, 'ABOVE_THRESHOLD', 'WITHIN_BENCHMARK')
           AS benchmark_status
FROM sales JOIN losses USING (store_id, date_id)
JOIN dim_store USING (store_id) JOIN dim_date USING (date_id)
