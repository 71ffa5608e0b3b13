WITH products AS (
    SELECT product_name, category, subcategory, sum(quantity) AS units,
           sum(quantity * unit_price) AS sales
    FROM fact_transactions JOIN dim_product USING (product_id) GROUP BY ALL
)
SELECT product_name, category, subcategory, units::BIGINT AS total_units,
       sales::DOUBLE AS total_sales,
       rank() OVER (ORDER BY sales DESC NULLS LAST)::INT AS sales_rank,
       round(sales * 1000000
             / (SELECT nullif(sum(quantity * unit_price) * 100, 0) FROM fact_transactions)) / 100 + 0
           AS pct_of_total_sales
FROM products
ORDER BY sales DESC NULLS LAST, product_name NULLS LAST, category NULLS LAST, subcategory NULLS LAST
LIMIT 20
