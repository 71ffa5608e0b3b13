SELECT 'transaction_id' AS issue, count(*) - count(DISTINCT transaction_id) AS duplicate_count
FROM fact_transactions
UNION ALL
SELECT 'labour_store_date',
       count(*) - count(DISTINCT (store_id, date_id))
                      FILTER (store_id IS NOT NULL AND date_id IS NOT NULL)
FROM fact_labour
UNION ALL
SELECT 'calendar_date_id', count(*) - count(DISTINCT date_id) FROM dim_date
