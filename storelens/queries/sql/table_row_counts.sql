SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
UNION ALL SELECT 'fact_labour', count(*) FROM fact_labour
UNION ALL SELECT 'fact_shrinkage', count(*) FROM fact_shrinkage
