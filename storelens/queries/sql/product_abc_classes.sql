WITH products AS (
    SELECT product_id, category, coalesce(sum(amount), 0) AS sales
    FROM dim_product LEFT JOIN {{_valid_lines}} USING (product_id) GROUP BY ALL
), placed AS (
    SELECT *, sum(sales) OVER (PARTITION BY category) AS total,
           sum(sales) OVER (PARTITION BY category ORDER BY sales DESC)
               - sum(sales) OVER (PARTITION BY category, sales) AS ahead
    FROM products
)
SELECT product_id, category, sales::DOUBLE AS net_sales,
       round(ahead * 1000000 / nullif(total * 100, 0)) / 100 AS ahead_pct,
       CASE WHEN sales > 0 AND ahead < 0.8 * total THEN 'A'
            WHEN sales > 0 AND ahead < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM placed
