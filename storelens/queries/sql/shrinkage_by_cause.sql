SELECT region, cause_code, month_number, month_name, year, count(*) AS incident_count,
       sum(shrinkage_value)::DOUBLE AS total_shrinkage_gbp,
       round(sum(shrinkage_value) * 100 / count(shrinkage_value)) / 100 + 0 AS avg_per_incident_gbp,
       rank() OVER (PARTITION BY region ORDER BY sum(shrinkage_value) DESC NULLS LAST)::INT
           AS rank_by_region
FROM fact_shrinkage JOIN dim_date USING (date_id) JOIN dim_store USING (store_id)
GROUP BY region, cause_code, month_number, month_name, year
