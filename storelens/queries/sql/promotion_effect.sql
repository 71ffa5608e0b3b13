WITH sides AS (
    SELECT product_id, is_promotion IS TRUE AS promoted, sum(quantity)::BIGINT AS units,
           sum(amount) AS sales, round(sum(amount) * 100 / sum(quantity))::BIGINT * 0.01 AS price,
           round(sum(quantity) * 100 / count(*)) / 100 AS per_line
    FROM {{_valid_lines}} GROUP BY ALL
), pairs AS (
    -- The last two are in pence times the regular units, so that they are whole numbers.
    SELECT product_id, category,
           r.units AS regular_units, r.sales::DOUBLE AS regular_sales,
           r.price::DOUBLE AS regular_price, r.per_line AS regular_units_per_line,
           p.units AS promoted_units, p.sales::DOUBLE AS promoted_sales,
           p.price::DOUBLE AS promoted_price, p.per_line AS promoted_units_per_line,
           p.units * (r.sales * 100)::HUGEINT AS worth,
           worth - r.units * (p.sales * 100)::HUGEINT AS forgone
    FROM sides r JOIN sides p USING (product_id) JOIN dim_product USING (product_id)
    WHERE p.promoted AND NOT r.promoted
)
SELECT * EXCLUDE (worth, forgone),
       sign(forgone) * ((2 * abs(forgone) + regular_units) // (2 * regular_units)) / 100
           AS discount_gbp,
       sign(forgone) * ((2000 * abs(forgone) + worth) // (2 * worth)) / 10 AS discount_pct
FROM pairs
