SELECT store_id, count(*) AS line_count, count(*) FILTER (delay > 1) AS late_lines,
       max(delay)::INT AS max_delay_days, count(*) FILTER (difference <> 0) AS mismatched_lines,
       coalesce(sum(difference), 0)::DOUBLE AS difference_gbp
FROM (
    SELECT store_id, load_timestamp::DATE - transaction_date AS delay,
           net_sales_value - quantity * unit_price AS difference
    FROM bronze_transactions
)
GROUP BY ALL
