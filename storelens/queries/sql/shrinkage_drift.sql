WITH RECURSIVE scored AS MATERIALIZED (
    SELECT store_id, year, fiscal_week, z,
           row_number() OVER (PARTITION BY store_id ORDER BY year, fiscal_week) AS step
    FROM {{_rolling_scores}} WHERE z IS NOT NULL
), walk AS (
    SELECT DISTINCT store_id, 0::BIGINT AS step, 0::DECIMAL(30, 2) AS total FROM scored
    UNION ALL
    SELECT s.store_id, s.step, greatest(0, if(total >= 4, 0, total) + z - 0.5)
    FROM walk w JOIN scored s ON s.store_id = w.store_id AND s.step = w.step + 1
)
SELECT store_id, year, fiscal_week, z::DOUBLE AS z_score, total::DOUBLE AS drift,
       total >= 4 AS alarm
FROM scored JOIN walk USING (store_id, step)
