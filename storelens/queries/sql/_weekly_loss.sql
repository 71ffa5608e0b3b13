SELECT fiscal_week, year, store_id, store_name, region, sum(shrinkage_value) AS loss,
       sum(shrinkage_units) AS units, count(*) AS incidents
FROM fact_shrinkage JOIN dim_date USING (date_id) JOIN dim_store USING (store_id)
GROUP BY ALL
