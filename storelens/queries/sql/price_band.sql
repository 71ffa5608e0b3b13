SELECT category,
       CASE WHEN unit_price < 2 THEN 'Low' WHEN unit_price < 5 THEN 'Mid'
            WHEN unit_price >= 5 THEN 'High' END AS price_band,
       count(*) AS line_count, sum(quantity)::BIGINT AS units_sold,
       sum(quantity * unit_price)::DOUBLE AS net_sales
FROM fact_transactions LEFT JOIN dim_product USING (product_id)
GROUP BY ALL
