WITH winners AS (
    SELECT DISTINCT ON (id) try_cast(transaction_id[2:] AS BIGINT) AS id,
           strftime(transaction_date, '%Y%m%d')::BIGINT AS date_id, store_id,
           quantity * unit_price AS amount
    FROM bronze_transactions
    WHERE regexp_full_match(transaction_id, 'T[0-9]{1,18}')
    ORDER BY load_timestamp DESC, transaction_date DESC, store_id DESC, product_id DESC,
             quantity DESC, unit_price DESC, transaction_hour DESC
), merged AS (
    SELECT date_id, store_id, quantity * unit_price AS amount, 'KEPT' AS origin
    FROM fact_transactions ANTI JOIN winners ON transaction_id = id
    UNION ALL
    SELECT date_id, store_id, amount,
           if(id IN (SELECT transaction_id FROM fact_transactions), 'UPDATED', 'INSERTED')
    FROM winners
)
SELECT date_id, store_id, count(*) FILTER (origin = 'KEPT') AS kept_lines,
       count(*) FILTER (origin = 'UPDATED') AS updated_lines,
       count(*) FILTER (origin = 'INSERTED') AS inserted_lines, sum(amount)::DOUBLE AS net_sales
FROM merged
GROUP BY ALL
