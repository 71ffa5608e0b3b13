WITH hours AS (
    SELECT store_id, is_weekend, transaction_hour, count(*) AS line_count,
           sum(quantity * unit_price)::DOUBLE AS net_sales
    FROM fact_transactions JOIN {{_days}} USING (date_id) JOIN dim_store USING (store_id)
    WHERE transaction_hour BETWEEN 0 AND 23
    GROUP BY ALL
)
SELECT *, line_count / sum(line_count) OVER (PARTITION BY store_id, is_weekend) AS line_share,
       row_number() OVER (
           PARTITION BY store_id, is_weekend ORDER BY line_count DESC, transaction_hour
       ) = 1 AS is_peak
FROM hours
