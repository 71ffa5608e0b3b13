SELECT printf('T%08d', transaction_id) AS transaction_id, store_id, product_id,
       full_date AS transaction_date, transaction_hour, quantity, unit_price::DOUBLE AS unit_price,
       (quantity * unit_price)::DOUBLE AS net_sales_value, 'SALE' AS transaction_type
FROM fact_transactions LEFT JOIN {{_days}} USING (date_id)
