-- All three facts per listed store and week, with each calendar day counted once.
WITH sales AS (
    SELECT store_id, year, fiscal_week, count(*) AS lines, sum(quantity * unit_price) AS sales
    FROM fact_transactions JOIN {{_days}} USING (date_id) GROUP BY ALL
), labour AS (
    SELECT store_id, year, fiscal_week, count(*) AS bookings, sum(total_labour_cost) AS cost
    FROM fact_labour JOIN {{_days}} USING (date_id) GROUP BY ALL
), losses AS (
    SELECT store_id, year, fiscal_week, count(*) AS incidents, sum(shrinkage_value) AS loss
    FROM fact_shrinkage JOIN {{_days}} USING (date_id) GROUP BY ALL
)
SELECT *
FROM sales
FULL JOIN labour USING (store_id, year, fiscal_week)
FULL JOIN losses USING (store_id, year, fiscal_week)
JOIN dim_store USING (store_id)
