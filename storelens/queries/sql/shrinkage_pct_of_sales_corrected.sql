SELECT store_id, store_name, region, year, fiscal_week, sales::DOUBLE AS net_sales,
       loss::DOUBLE AS shrinkage_gbp,
       round(loss * 10000000 / nullif(sales * 100, 0)) / 1000 + 0 AS shrinkage_pct,
       if(sign(sales) * (loss - 0.015 * sales) > 0, 'ABOVE_THRESHOLD', 'WITHIN_BENCHMARK')
           AS benchmark_status
FROM {{_weekly_ledger}}
WHERE lines > 0 AND incidents > 0
