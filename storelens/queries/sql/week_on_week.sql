WITH weeks AS (
    SELECT store_id, fiscal_week, year, store_name, sum(quantity * unit_price) AS sales
    FROM fact_transactions JOIN dim_date USING (date_id) JOIN dim_store USING (store_id)
    GROUP BY ALL
), paired AS (
    SELECT *, lag(sales) OVER (PARTITION BY store_id ORDER BY year, fiscal_week) AS earlier
    FROM weeks
)
SELECT store_id, fiscal_week, year, store_name, sales::DOUBLE AS net_sales,
       earlier::DOUBLE AS prior_week_sales, (sales - earlier)::DOUBLE AS variance_gbp,
       round((sales - earlier) * 100000 / nullif(earlier * 100, 0)) / 10 + 0 AS variance_pct
FROM paired
