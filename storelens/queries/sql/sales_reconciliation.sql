SELECT store_known, product_known, calendar_rows, count(*) AS line_count,
       sum(amount)::DOUBLE AS net_sales
FROM (
    SELECT EXISTS (FROM dim_store s WHERE s.store_id = t.store_id) AS store_known,
           EXISTS (FROM dim_product p WHERE p.product_id = t.product_id) AS product_known,
           (SELECT count(*) FROM dim_date d WHERE d.date_id = t.date_id) AS calendar_rows,
           quantity * unit_price AS amount
    FROM fact_transactions t
)
GROUP BY ALL
