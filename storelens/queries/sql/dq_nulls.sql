SELECT table_name, column_name, total - filled AS null_count,
       round(10000 * (total - filled) / nullif(total, 0)) / 100 AS null_pct
FROM (
    SELECT 'fact_transactions', 'date_id', count(*), count(date_id) FROM fact_transactions
    UNION ALL
    SELECT 'fact_transactions', 'store_id', count(*), count(store_id) FROM fact_transactions
    UNION ALL
    SELECT 'fact_transactions', 'unit_price', count(*), count(unit_price) FROM fact_transactions
    UNION ALL
    SELECT 'fact_labour', 'total_labour_cost', count(*), count(total_labour_cost) FROM fact_labour
) counts(table_name, column_name, total, filled)
