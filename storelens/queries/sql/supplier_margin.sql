WITH suppliers AS (
    SELECT supplier_id, is_own_label, count(DISTINCT product_id) AS products_sold,
           sum(quantity * p.unit_price) AS listed, sum(quantity * t.unit_price) AS sales,
           sum(quantity * cost_price) AS cost
    FROM bronze_transactions t JOIN (SELECT DISTINCT * FROM bronze_product) p USING (product_id)
    WHERE quantity > 0 AND t.unit_price > 0 AND quantity * t.unit_price <= 10000
      AND p.unit_price IS NOT NULL AND cost_price IS NOT NULL
    GROUP BY ALL
)
SELECT supplier_id, is_own_label, products_sold, listed::DOUBLE AS list_value,
       sales::DOUBLE AS net_sales, cost::DOUBLE AS cost_of_goods,
       round(sales * 100000 / nullif(listed * 100, 0)) / 10 + 0 AS realised_pct,
       round((sales - cost) * 100000 / (sales * 100)) / 10 + 0 AS margin_pct
FROM suppliers
