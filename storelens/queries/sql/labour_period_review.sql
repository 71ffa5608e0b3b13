SELECT store_id, fiscal_week, store_name, region, net_sales AS net_sales_gbp,
       labour_cost AS labour_cost_gbp, labour_cost_pct AS labour_pct, labour_status AS status
FROM {{labour_cost_pct}}
WHERE year = 2024 AND fiscal_week <= 8
