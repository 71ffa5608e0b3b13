SELECT *
FROM {{dq_date_gaps}}
WHERE gap_days - 1 > (
    SELECT count(DISTINCT full_date) FROM dim_date
    WHERE full_date > prev_date AND full_date < gap_after_this_date
)
