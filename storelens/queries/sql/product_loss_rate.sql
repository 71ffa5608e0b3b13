WITH products AS (
    SELECT product_id, category,
           (SELECT coalesce(sum(quantity * unit_price), 0) FROM fact_transactions t
            WHERE t.product_id = p.product_id) AS sales,
           (SELECT coalesce(sum(shrinkage_value), 0) FROM fact_shrinkage s
            WHERE s.product_id = p.product_id) AS loss,
           (SELECT count(*) FROM fact_shrinkage s WHERE s.product_id = p.product_id) AS incidents
    FROM dim_product p
)
SELECT product_id, category, sales::DOUBLE AS net_sales, loss::DOUBLE AS shrinkage_gbp,
       incidents AS incident_count, if(sales > 0, 100 * loss / sales, NULL) AS shrinkage_pct,
       sales > 0 AND loss > 0.015 * sales AS above_benchmark,
       rank() OVER (PARTITION BY category ORDER BY loss DESC)::INT AS category_rank
FROM products
