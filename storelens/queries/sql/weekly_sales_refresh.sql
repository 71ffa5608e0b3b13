SELECT store_id, year, fiscal_week, count(*) AS line_count, sum(amount)::DOUBLE AS net_sales,
       count(DISTINCT date_id) AS trading_days, bool_or(from_feed) AS refreshed
FROM (
    SELECT store_id, date_id, quantity * unit_price AS amount, false AS from_feed
    FROM fact_transactions
    UNION ALL
    SELECT store_id, strftime(transaction_date, '%Y%m%d')::BIGINT, quantity * unit_price, true
    FROM bronze_transactions
) JOIN {{_days}} USING (date_id)
WHERE store_id IS NOT NULL
GROUP BY ALL
