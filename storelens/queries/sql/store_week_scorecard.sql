WITH weeks AS (
    SELECT *, coalesce(sales, 0) - coalesce(cost, 0) - coalesce(loss, 0) AS contribution
    FROM {{_weekly_ledger}}
)
SELECT store_id, year, fiscal_week, region, sales::DOUBLE AS net_sales,
       cost::DOUBLE AS labour_cost, loss::DOUBLE AS shrinkage_gbp,
       100 * cost / nullif(sales, 0) AS labour_pct, 100 * loss / nullif(sales, 0) AS shrinkage_pct,
       contribution::DOUBLE AS contribution_gbp,
       rank() OVER (PARTITION BY region, year, fiscal_week ORDER BY contribution DESC)::INT
           AS region_rank
FROM weeks
