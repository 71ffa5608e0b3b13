WITH incidents AS (
    SELECT * FROM fact_shrinkage JOIN dim_date USING (date_id) WHERE shrinkage_value IS NOT NULL
), causes AS (
    SELECT DISTINCT ON (store_id, year, fiscal_week) store_id, year, fiscal_week,
           cause_code AS top_cause, sum(shrinkage_value)::DOUBLE AS top_cause_gbp
    FROM incidents GROUP BY ALL ORDER BY top_cause_gbp DESC, top_cause NULLS LAST
), products AS (
    SELECT DISTINCT ON (store_id, year, fiscal_week) store_id, year, fiscal_week,
           product_id AS top_product_id, sum(shrinkage_value)::DOUBLE AS top_product_gbp
    FROM incidents GROUP BY ALL ORDER BY top_product_gbp DESC, top_product_id NULLS LAST
)
SELECT store_id, year, fiscal_week, alert_level, this_week_gbp,
       top_cause, top_cause_gbp, top_product_id, top_product_gbp
FROM {{rolling_zscore_alerts}}
JOIN causes USING (store_id, year, fiscal_week) JOIN products USING (store_id, year, fiscal_week)
WHERE z_score > 0
