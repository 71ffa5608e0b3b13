SELECT CASE grouping(region, store_id) WHEN 0 THEN 'STORE' WHEN 1 THEN 'REGION' ELSE 'CHAIN' END
           AS level,
       region, store_id, year, month_number, count(*) AS line_count,
       sum(quantity * unit_price)::DOUBLE AS net_sales,
       count(DISTINCT transaction_id) AS transactions, count(DISTINCT product_id) AS products
FROM fact_transactions JOIN {{_days}} USING (date_id) JOIN dim_store USING (store_id)
GROUP BY year, month_number, ROLLUP (region, store_id)
