WITH sales AS (
    SELECT date_id, store_id, sum(quantity * unit_price) AS sales FROM fact_transactions GROUP BY ALL
), labour AS (
    SELECT date_id, store_id, sum(total_labour_cost) AS cost FROM fact_labour GROUP BY ALL
)
SELECT date_id, store_id, sales::DOUBLE AS net_sales, cost::DOUBLE AS labour_cost,
       round(cost * 1000000 / (sales * 100)) / 100 + 0 AS labour_pct,
       CASE WHEN sign(sales) * (cost - 0.25 * sales) > 0 THEN 'LABOUR_HIGH'
            WHEN sign(sales) * (cost - 0.03 * sales) < 0 THEN 'LABOUR_LOW' END AS dq_flag
FROM sales JOIN labour USING (date_id, store_id)
WHERE dq_flag IS NOT NULL
