WITH weeks AS (
    SELECT DISTINCT year, fiscal_week, dense_rank() OVER (ORDER BY year, fiscal_week) AS place
    FROM dim_date
), overspent AS (
    SELECT *, place - row_number() OVER (PARTITION BY store_id ORDER BY place) AS run
    FROM {{_weekly_ledger}} JOIN weeks USING (year, fiscal_week)
    WHERE sales > 0 AND cost > 0.14 * sales
)
SELECT store_id, arg_min(year, place) AS start_year, arg_min(fiscal_week, place) AS start_week,
       arg_max(year, place) AS end_year, arg_max(fiscal_week, place) AS end_week,
       count(*) AS week_count, sum(sales)::DOUBLE AS net_sales, sum(cost)::DOUBLE AS labour_cost,
       sum(cost - 0.14 * sales)::DOUBLE AS excess_gbp
FROM overspent
GROUP BY store_id, run
HAVING count(*) >= 3
