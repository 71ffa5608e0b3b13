SELECT transaction_id, store_id::BIGINT AS store_id, product_id::BIGINT AS product_id,
       transaction_date::DATE AS transaction_date, transaction_hour::INT AS transaction_hour,
       quantity::INT AS quantity, unit_price::DECIMAL(8, 2)::DOUBLE AS unit_price,
       net_sales_value::DECIMAL(10, 2)::DOUBLE AS net_sales_value, transaction_type,
       TIMESTAMP '2025-05-31 23:59:59' AS load_timestamp, 'PENDING' AS data_quality_flag,
       file_name, line_no
FROM {{_till_records}}
WHERE reason IS NULL
