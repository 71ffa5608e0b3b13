WITH days AS (
    SELECT unnest(generate_series(
        DATE '2023-01-01', greatest(DATE '2024-12-30', max(load_timestamp)::DATE), INTERVAL 1 DAY
    ))::DATE AS d
    FROM bronze_transactions
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS full_date, year(d)::INT AS year,
       month(d)::INT AS month, monthname(d) AS month_name, quarter(d)::INT AS quarter,
       (isodow(d) - 1)::INT AS day_of_week, dayname(d) AS day_name,
       weekofyear(d)::INT AS week_number, ((d - DATE '2023-01-01') // 7 + 1)::INT AS fiscal_week,
       year(d)::INT AS fiscal_year, (isodow(d) > 5)::INT AS is_weekend,
       (strftime(d, '%m-%d') >= '12-15')::INT AS is_bank_holiday
FROM days
