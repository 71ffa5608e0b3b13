WITH judged AS (
    SELECT *,
           CASE WHEN transaction_date IS NULL OR store_id IS NULL OR unit_price IS NULL
                    THEN 'NULL_VALUE'
                WHEN store_id NOT IN (SELECT store_id FROM bronze_store) OR product_id IS NULL
                    OR product_id NOT IN (SELECT product_id FROM bronze_product)
                    OR strftime(transaction_date, '%Y%m%d')::BIGINT
                        NOT IN (SELECT date_id FROM dim_date) THEN 'ORPHAN'
                WHEN unit_price <= 0 OR quantity <= 0 OR transaction_date > DATE '2025-05-31'
                    OR quantity * unit_price > 10000 THEN 'INVALID' END AS failure
    FROM bronze_transactions
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id, failure
        ORDER BY transaction_date, store_id, product_id, transaction_hour, quantity, unit_price,
                 net_sales_value, transaction_type, load_timestamp
    ) AS place
    FROM judged
)
SELECT * EXCLUDE (failure, place) REPLACE (
    unit_price::DOUBLE AS unit_price, net_sales_value::DOUBLE AS net_sales_value,
    coalesce(failure, if(transaction_id IS NULL OR place > 1, 'DUPLICATE', 'OK')) AS data_quality_flag
)
FROM placed
