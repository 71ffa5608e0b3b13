WITH days AS (
    SELECT start, unnest(generate_series(start, DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT make_date(least(2024, year(min(open_date))), 1, 1) AS start FROM dim_store)
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_id, d AS full_date, dayname(d) AS day_of_week,
       isodow(d)::INT AS day_number, weekofyear(d)::INT AS week_number,
       if(sunday < start, 1, (dayofyear(sunday) - 1) // 7 + 1)::INT AS fiscal_week,
       month(d)::INT AS month_number, monthname(d) AS month_name, quarter(d)::INT AS quarter,
       year(d)::INT AS year, isodow(d) > 5 AS is_weekend,
       date_id IN (
           20240101, 20240329, 20240401, 20240506, 20240527, 20240826, 20241225, 20241226,
           20250101, 20250418, 20250421, 20250505, 20250526, 20250825, 20251225, 20251226
       ) AS is_bank_holiday
FROM (SELECT *, d - dayofweek(d)::INT AS sunday FROM days)
