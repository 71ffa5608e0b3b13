WITH loads(table_name, status, rows_loaded) AS (
    SELECT 'dim_date', 'MISSING', 0
    UNION ALL SELECT 'dim_store', 'LOADED', count(*) FROM bronze_store
    UNION ALL SELECT 'dim_product', 'LOADED', count(*) FROM bronze_product
    UNION ALL SELECT 'fact_transactions', 'LOADED', count(*) FROM bronze_transactions
    UNION ALL SELECT 'fact_labour', 'LOADED', count(*) FROM bronze_labour
    UNION ALL SELECT 'fact_shrinkage', 'LOADED', count(*) FROM bronze_shrinkage
)
SELECT * FROM loads
UNION ALL
SELECT 'TOTAL', 'TOTAL', sum(rows_loaded)::BIGINT FROM loads
