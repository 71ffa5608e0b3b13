WITH weeks AS (SELECT * FROM {{_weekly_ledger}} WHERE sales > 0)
SELECT a.region, a.year, a.fiscal_week, count(*) AS comparable_stores,
       sum(a.sales)::DOUBLE AS net_sales, sum(b.sales)::DOUBLE AS prior_year_sales,
       100 * sum(a.sales - b.sales) / sum(b.sales) AS growth_pct
FROM weeks a
JOIN weeks b ON a.store_id = b.store_id AND a.fiscal_week = b.fiscal_week AND a.year = b.year + 1
GROUP BY ALL
