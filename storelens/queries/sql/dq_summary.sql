WITH daily AS (
    SELECT date_id, sum(quantity * unit_price) AS sales FROM fact_transactions GROUP BY ALL
)
SELECT metric, value::DOUBLE AS value
FROM (VALUES
    ('transactions', (SELECT count(*) FROM fact_transactions)),
    ('stores', (SELECT count(DISTINCT store_id) FROM fact_transactions)),
    ('products', (SELECT count(DISTINCT product_id) FROM fact_transactions)),
    ('days', (SELECT count(date_id) FROM daily)),
    ('net_sales_gbp', (SELECT sum(sales) FROM daily)),
    ('avg_daily_sales_gbp', (SELECT round(sum(sales) * 100 / count(sales)) / 100 FROM daily)),
    ('shrinkage_gbp', (SELECT sum(shrinkage_value) FROM fact_shrinkage)),
    ('labour_cost_gbp', (SELECT sum(total_labour_cost) FROM fact_labour))
) totals(metric, value)
