SELECT fiscal_week, year, store_name, region, sum(quantity * unit_price)::DOUBLE AS net_sales,
       count(DISTINCT date_id) AS trading_days,
       round(sum(quantity * unit_price) * 100 / trading_days) / 100 + 0 AS avg_daily_sales
FROM fact_transactions JOIN dim_date USING (date_id) JOIN dim_store USING (store_id)
GROUP BY fiscal_week, year, store_name, region
