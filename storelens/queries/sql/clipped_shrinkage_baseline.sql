WITH RECURSIVE passes AS (
    SELECT store_id, list(loss::DOUBLE) AS kept, count(*) AS weeks, 0 AS rounds
    FROM {{_weekly_loss}} WHERE loss IS NOT NULL GROUP BY store_id
    UNION ALL
    SELECT store_id, calm, weeks, rounds + 1
    FROM (
        SELECT *, [x FOR x IN kept IF round((x - list_avg(kept)) / list_stddev_pop(kept), 6) < 3]
                      AS calm
        FROM passes WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(calm) < len(kept)
)
SELECT store_id, len(kept) AS kept_weeks, weeks - len(kept) AS removed_weeks, rounds,
       list_avg(kept) AS baseline_mean,
       if(list_min(kept) < list_max(kept), list_stddev_pop(kept), 0) AS baseline_stddev
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY store_id)
