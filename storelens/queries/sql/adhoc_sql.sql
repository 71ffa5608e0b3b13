SELECT store_format, category, count(*) AS line_count,
       count(*) FILTER (is_promotion) AS promoted_lines,
       sum(quantity * unit_price)::DOUBLE AS net_sales,
       sum(if(is_promotion, quantity * unit_price, NULL))::DOUBLE AS promoted_sales
FROM fact_transactions JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
GROUP BY ALL
