WITH lines AS (
    SELECT * FROM fact_transactions SEMI JOIN dim_product USING (product_id) WHERE unit_price > 0
), medians AS (
    SELECT product_id, quantile_disc(unit_price, 0.5) AS usual FROM lines GROUP BY ALL
)
SELECT product_id, unit_price::DOUBLE AS unit_price, count(*) AS line_count,
       sum(quantity * unit_price)::DOUBLE AS net_sales, usual::DOUBLE AS usual_price,
       if(unit_price > usual, 'PRICE_HIGH', 'PRICE_LOW') AS dq_flag
FROM lines JOIN medians USING (product_id)
WHERE unit_price > 3 * usual OR 3 * unit_price < usual
GROUP BY ALL
