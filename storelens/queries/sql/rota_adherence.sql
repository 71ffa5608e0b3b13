WITH weeks AS (
    SELECT store_id, year, fiscal_week, count(*) AS booking_count,
           sum(hours_scheduled) AS planned, sum(hours_worked) AS worked,
           sum((hours_worked - hours_scheduled) * hourly_rate) AS overrun
    FROM fact_labour JOIN {{_days}} USING (date_id) JOIN dim_store USING (store_id)
    WHERE hours_scheduled IS NOT NULL AND hours_worked IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, year, fiscal_week, booking_count, planned::DOUBLE AS hours_scheduled,
       worked::DOUBLE AS hours_worked, round(overrun, 2)::DOUBLE AS overrun_gbp,
       round(worked * 10000 / nullif(planned * 10, 0)) / 10 + 0 AS adherence_pct,
       CASE WHEN sign(planned) * (worked - 1.05 * planned) > 0 THEN 'OVER_ROTA'
            WHEN sign(planned) * (worked - 0.95 * planned) < 0 THEN 'UNDER_ROTA'
            ELSE 'ON_ROTA' END AS rota_status
FROM weeks
