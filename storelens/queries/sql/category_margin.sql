WITH totals AS (
    SELECT category, year, quarter, coalesce(is_promotion, false) AS promoted,
           sum(quantity * unit_price) AS sales,
           coalesce(sum(quantity * unit_price) FILTER (unit_cost IS NOT NULL), 0) AS costed,
           coalesce(sum(quantity * unit_cost), 0) AS goods
    FROM fact_transactions JOIN {{_days}} USING (date_id) JOIN dim_product USING (product_id)
    WHERE quantity * unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT category, year, quarter, promoted, sales::DOUBLE AS net_sales,
       costed::DOUBLE AS costed_sales, goods::DOUBLE AS cost_of_goods,
       (costed - goods)::DOUBLE AS gross_margin,
       100 * (costed - goods) / nullif(costed, 0) AS margin_pct
FROM totals
