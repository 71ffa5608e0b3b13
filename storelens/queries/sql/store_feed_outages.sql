WITH trading AS (
    SELECT * FROM {{_days}}
    WHERE NOT is_weekend AND NOT is_bank_holiday AND full_date <= DATE '2024-12-31'
), expected AS (
    SELECT s.store_id, full_date,
           EXISTS (FROM fact_transactions t WHERE t.store_id = s.store_id AND t.date_id = d.date_id)
               AS sold,
           EXISTS (FROM fact_labour l WHERE l.store_id = s.store_id AND l.date_id = d.date_id
                   AND hours_worked > 0) AS staffed
    FROM dim_store s JOIN trading d ON full_date >= coalesce(open_date, DATE '0001-01-01')
), runs AS (
    SELECT *, sum(sold::INT) OVER (PARTITION BY store_id ORDER BY full_date) AS run FROM expected
)
SELECT store_id, min(full_date) AS first_date, max(full_date) AS last_date, count(*) AS missed_days,
       count(*) FILTER (staffed) AS staffed_days,
       if(bool_or(staffed), 'FEED_FAILURE', 'CLOSED') AS likely_cause
FROM runs
WHERE NOT sold
GROUP BY store_id, run
