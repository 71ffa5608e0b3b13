WITH days AS (
    SELECT store_id, region, full_date, is_bank_holiday, sum(amount) AS sales
    FROM {{_valid_lines}} JOIN {{_days}} USING (date_id) JOIN dim_store USING (store_id)
    GROUP BY ALL
), stores AS (
    SELECT h.store_id, h.region, h.full_date AS holiday, h.sales,
           round(sum(d.sales) * 100 / count(*))::BIGINT * 0.01 AS usual
    FROM days h JOIN days d ON d.store_id = h.store_id
    WHERE h.is_bank_holiday AND NOT d.is_bank_holiday
      AND h.full_date - d.full_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT region, holiday, count(*) AS comparable_stores, sum(sales)::DOUBLE AS holiday_sales,
       sum(usual)::DOUBLE AS usual_sales,
       round(sum(sales - usual) * 100000 / (sum(usual) * 100)) / 10 + 0 AS uplift_pct
FROM stores
GROUP BY ALL
