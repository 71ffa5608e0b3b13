WITH history AS (
    SELECT *, count(loss) OVER w AS weeks, sum(loss) OVER w AS total,
           if(min(loss) OVER w < max(loss) OVER w, stddev_pop(loss) OVER w, NULL) AS deviation
    FROM {{_weekly_loss}}
    WINDOW w AS (PARTITION BY store_id)
), scored AS (
    SELECT *, ((weeks * loss - total) / weeks / deviation)::DECIMAL(30, 10) AS z FROM history
)
SELECT store_id, fiscal_week, year, store_name, region, loss::DOUBLE AS shrinkage_gbp,
       round(total * 100 / weeks) / 100 + 0 AS store_baseline_gbp,
       round((weeks * loss - total) * 100 / weeks) / 100 AS variance_gbp,
       round(z, 2)::DOUBLE AS z_score,
       CASE WHEN z >= 3 THEN 'CRITICAL' WHEN z >= 2.5 THEN 'HIGH' ELSE 'ELEVATED' END AS alert_level
FROM scored
WHERE z >= 2
