WITH years AS (
    SELECT store_id, year, store_format, count(DISTINCT date_id) AS selling_days,
           sum(amount) AS sales, if(store_size_sqft > 0, store_size_sqft, NULL) AS area
    FROM {{_valid_lines}} JOIN {{_days}} USING (date_id) JOIN dim_store USING (store_id)
    GROUP BY ALL
)
SELECT store_id, year, store_format, selling_days, sales::DOUBLE AS net_sales,
       round(sales * 100000 / (area * selling_days)) / 100 AS density_gbp,
       rank() OVER (PARTITION BY store_format, year ORDER BY density_gbp DESC)::INT AS format_rank
FROM years
