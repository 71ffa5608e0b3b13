SELECT 'weekly_sales' AS report, count(*) AS result_rows,
       sum(net_sales::DECIMAL(18, 2))::DOUBLE AS sales_total
FROM {{weekly_sales}}
UNION ALL
SELECT 'labour_cost_pct', count(*), sum(net_sales::DECIMAL(18, 2)) FROM {{labour_cost_pct}}
UNION ALL
SELECT 'week_on_week', count(*), sum(net_sales::DECIMAL(18, 2)) FROM {{week_on_week}}
UNION ALL
SELECT 'category_region_sales', count(*), sum(net_sales::DECIMAL(18, 2))
FROM {{category_region_sales}}
UNION ALL
SELECT 'top_products', count(*), sum(total_sales::DECIMAL(18, 2)) FROM {{top_products}}
