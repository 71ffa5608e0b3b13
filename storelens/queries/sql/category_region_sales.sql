SELECT region, category, month_number, month_name, year,
       sum(quantity * unit_price)::DOUBLE AS net_sales, sum(quantity)::BIGINT AS units_sold,
       count(DISTINCT transaction_id) AS transactions,
       round(sum(quantity * unit_price) * 100 / nullif(transactions, 0)) / 100 + 0
           AS avg_basket_value
FROM fact_transactions
JOIN dim_date USING (date_id) JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
GROUP BY region, category, month_number, month_name, year
