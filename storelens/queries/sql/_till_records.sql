WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(trim(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ' '), '')
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM (SELECT DISTINCT * FROM till_export)
), headers AS (
    SELECT file_name, fields AS header FROM split
    WHERE line_no = 1 AND len(fields) = 9 AND list_has_all(fields, [
        'transaction_id', 'store_id', 'product_id', 'transaction_date', 'transaction_hour',
        'quantity', 'unit_price', 'net_sales_value', 'transaction_type'
    ])
), named AS (
    SELECT file_name, line_no, line_text,
           CASE WHEN header IS NULL THEN 'BAD_HEADER'
                WHEN len(fields) IS DISTINCT FROM 9 THEN 'BAD_SHAPE' END AS unreadable,
           fields[list_position(header, 'transaction_id')] AS transaction_id,
           fields[list_position(header, 'store_id')] AS store_id,
           fields[list_position(header, 'product_id')] AS product_id,
           fields[list_position(header, 'transaction_date')] AS transaction_date,
           fields[list_position(header, 'transaction_hour')] AS transaction_hour,
           fields[list_position(header, 'quantity')] AS quantity,
           fields[list_position(header, 'unit_price')] AS unit_price,
           fields[list_position(header, 'net_sales_value')] AS net_sales_value,
           fields[list_position(header, 'transaction_type')] AS transaction_type
    FROM split LEFT JOIN headers USING (file_name)
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
)
SELECT *,
       CASE WHEN unreadable IS NOT NULL THEN NULL
            WHEN length(transaction_id) > 12 THEN 'transaction_id'
            WHEN store_id NOT SIMILAR TO '-?[0-9]+'
                OR store_id > '' AND try_cast(store_id AS BIGINT) IS NULL THEN 'store_id'
            WHEN product_id NOT SIMILAR TO '-?[0-9]+'
                OR product_id > '' AND try_cast(product_id AS BIGINT) IS NULL THEN 'product_id'
            WHEN transaction_date NOT SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                OR transaction_date < '0001'
                OR transaction_date > '' AND try_cast(transaction_date AS DATE) IS NULL
                THEN 'transaction_date'
            WHEN transaction_hour NOT SIMILAR TO '-?[0-9]+'
                OR transaction_hour > '' AND try_cast(transaction_hour AS INT) IS NULL
                THEN 'transaction_hour'
            WHEN quantity NOT SIMILAR TO '-?[0-9]+'
                OR quantity > '' AND try_cast(quantity AS INT) IS NULL THEN 'quantity'
            WHEN unit_price NOT SIMILAR TO '-?0*[0-9]{1,6}(\.[0-9]{1,2})?' THEN 'unit_price'
            WHEN net_sales_value NOT SIMILAR TO '-?0*[0-9]{1,8}(\.[0-9]{1,2})?'
                THEN 'net_sales_value'
            WHEN length(transaction_type) > 10 THEN 'transaction_type' END AS bad_column,
       coalesce(unreadable, if(bad_column IS NULL, NULL, 'BAD_VALUE')) AS reason
FROM named
