SELECT store_id, transaction_date, count(*) AS line_count, sum(quantity)::BIGINT AS units_sold,
       sum(quantity * unit_price)::DOUBLE AS net_sales, max(load_timestamp)::DATE AS last_load_date
FROM bronze_transactions
WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
