WITH sales AS (
    SELECT store_id, transaction_date AS business_date, sum(quantity * unit_price) AS sales
    FROM bronze_transactions GROUP BY ALL
), labour AS (
    SELECT store_id, shift_date AS business_date, sum(total_labour_cost) AS cost
    FROM bronze_labour GROUP BY ALL
)
SELECT store_id, business_date, sales::DOUBLE AS net_sales, cost::DOUBLE AS labour_cost,
       round(cost * 1000000 / nullif(sales * 100, 0)) / 100 + 0 AS labour_pct,
       CASE WHEN sign(sales) * (cost - 0.25 * sales) > 0 THEN 'LABOUR_HIGH'
            WHEN sign(sales) * (cost - 0.03 * sales) < 0 THEN 'LABOUR_LOW' ELSE 'OK' END AS dq_flag
FROM sales JOIN labour USING (store_id, business_date)
