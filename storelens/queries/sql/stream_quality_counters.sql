SELECT load_timestamp::DATE AS load_date, hour(load_timestamp)::INT AS load_hour,
       count(*) AS line_count,
       count(*) FILTER (transaction_date IS NULL OR store_id IS NULL OR unit_price IS NULL)
           AS null_lines,
       count(*) FILTER (known IS NOT TRUE) AS orphan_lines,
       count(*) FILTER (unit_price <= 0 OR quantity <= 0 OR quantity * unit_price > 10000
                        OR transaction_date > load_timestamp::DATE) AS invalid_lines
FROM (
    SELECT *, store_id IN (SELECT store_id FROM bronze_store)
              AND product_id IN (SELECT product_id FROM bronze_product)
              AND strftime(transaction_date, '%Y%m%d')::BIGINT IN (SELECT date_id FROM dim_date)
                  AS known
    FROM bronze_transactions
)
GROUP BY ALL
