WITH weeks AS (
    SELECT store_id, year, fiscal_week, target_weekly_sales AS target,
           sum(quantity * unit_price) AS sales
    FROM bronze_transactions
    JOIN (SELECT DISTINCT * FROM bronze_store) USING (store_id)
    JOIN {{_days}} ON date_id = strftime(transaction_date, '%Y%m%d')::BIGINT
    WHERE transaction_date <= DATE '2025-05-31'
    GROUP BY ALL
)
SELECT store_id, year, fiscal_week, sales::DOUBLE AS net_sales, target::DOUBLE AS target_gbp,
       (sales - target)::DOUBLE AS gap_gbp, 100 * sales / nullif(target, 0) AS attainment_pct,
       sum(sales - target) OVER (PARTITION BY store_id, year ORDER BY fiscal_week)::DOUBLE
           AS ytd_gap_gbp
FROM weeks
