WITH versions AS {{store_dimension_history}}, lines AS (
    SELECT year, month_number, past.region AS region_then, latest.region AS region_now,
           coalesce(quantity * unit_price, 0) AS amount
    FROM fact_transactions JOIN {{_days}} USING (date_id)
    JOIN versions past USING (store_id) JOIN versions latest USING (store_id)
    WHERE full_date >= coalesce(past.valid_from, '-infinity')
      AND full_date < coalesce(past.valid_to, 'infinity') AND latest.valid_to IS NULL
), entries (region, year, month_number, earlier, later) AS (
    SELECT region_then, year, month_number, amount, 0 FROM lines
    UNION ALL
    SELECT region_now, year, month_number, 0, amount FROM lines
)
SELECT region, year, month_number, sum(earlier)::DOUBLE AS sales_then,
       sum(later)::DOUBLE AS sales_now, sum(later - earlier)::DOUBLE AS restated_gbp
FROM entries
GROUP BY ALL
