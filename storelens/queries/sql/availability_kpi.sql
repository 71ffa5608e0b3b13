WITH weeks AS (
    SELECT *, dense_rank() OVER (ORDER BY year, fiscal_week) AS week_index FROM {{_days}}
), sold AS (
    SELECT store_id, product_id, year, fiscal_week, week_index, count(*) AS lines
    FROM fact_transactions
    JOIN weeks USING (date_id) JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
    WHERE quantity > 0 AND is_active IS NOT FALSE
    GROUP BY ALL
), store_weeks AS (
    SELECT DISTINCT store_id, year, fiscal_week, week_index FROM sold
), lives AS (
    SELECT product_id, min(week_index) AS first_week, max(week_index) AS last_week,
           sum(lines) AS lines
    FROM sold GROUP BY ALL
), products AS (
    SELECT product_id, first_week,
           lines * 1000000 // (SELECT count(*) FROM store_weeks WHERE week_index <= last_week) + 1
               AS demand
    FROM lives
), bands AS (
    SELECT week_index, sum(demand) AS band_demand, count(*) AS band_products,
           sum(sum(demand)) OVER (PARTITION BY week_index) AS whole
    FROM products JOIN (SELECT DISTINCT week_index FROM weeks) ON first_week <= week_index
    GROUP BY week_index, floor(ln(demand) * 10)
), in_window AS (
    SELECT w.*, product_id, sum(lines) AS lines
    FROM store_weeks w
    JOIN sold s ON s.store_id = w.store_id AND w.week_index - s.week_index BETWEEN 0 AND 3
    GROUP BY ALL
), recent AS (
    SELECT store_id, year, fiscal_week, week_index, sum(lines)::BIGINT AS line_count,
           count(*) AS products_sold, sum(demand) AS seen
    FROM in_window JOIN products USING (product_id) GROUP BY ALL
), ranges AS (
    SELECT week_index, whole, list([band_demand, band_demand / band_products]) AS pools
    FROM bands GROUP BY ALL
)
SELECT store_id, year, fiscal_week, line_count, products_sold,
       round(100 * seen / whole, 1) AS sold_pct,
       round(100 * list_reduce([1, 0, 0, 0, 0]::DOUBLE[], lambda part, n: least(1, seen / list_sum(
           [pool[1] * (1 - exp(-line_count / part * pool[2] / whole)) FOR pool IN pools]
       ))), 1) AS availability_pct
FROM recent JOIN ranges USING (week_index)
