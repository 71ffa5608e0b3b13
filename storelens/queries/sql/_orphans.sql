SELECT 'transaction_store' AS issue_type, store_id AS missing_key, date_id,
       quantity * unit_price AS amount
FROM fact_transactions ANTI JOIN dim_store USING (store_id)
UNION ALL
SELECT 'transaction_product', product_id, date_id, quantity * unit_price
FROM fact_transactions ANTI JOIN dim_product USING (product_id)
UNION ALL
SELECT 'transaction_date', date_id, date_id, quantity * unit_price
FROM fact_transactions ANTI JOIN dim_date USING (date_id)
UNION ALL
SELECT 'shrinkage_store', store_id, date_id, shrinkage_value
FROM fact_shrinkage ANTI JOIN dim_store USING (store_id)
