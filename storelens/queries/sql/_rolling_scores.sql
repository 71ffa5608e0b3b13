-- The inner rounding to 10 places removes floating-point noise around ties.
WITH history AS (
    SELECT *, count(loss) OVER w AS weeks, sum(loss) OVER w AS total,
           CASE WHEN min(loss) OVER w < max(loss) OVER w THEN stddev_samp(loss) OVER w
                WHEN count(loss) OVER w > 1 THEN 0 END AS deviation
    FROM {{_weekly_loss}}
    WINDOW w AS (
        PARTITION BY store_id ORDER BY year, fiscal_week ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE WHEN weeks >= 4 AND deviation > 0
               THEN round(((weeks * loss - total) / weeks / deviation)::DECIMAL(30, 10), 2) END AS z
FROM history
