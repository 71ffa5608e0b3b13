SELECT full_date AS gap_after_this_date, lag(full_date) OVER (ORDER BY full_date) AS prev_date,
       (full_date - prev_date)::INT AS gap_days
FROM (SELECT DISTINCT full_date FROM dim_date WHERE NOT is_weekend AND NOT is_bank_holiday)
QUALIFY gap_days > 1
