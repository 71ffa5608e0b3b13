UNPIVOT (
    SELECT count(*) FILTER (unit_price <= 0) AS non_positive_price,
           count(*) FILTER (quantity <= 0) AS non_positive_quantity,
           count(*) FILTER (quantity * unit_price > 10000) AS line_value_outlier,
           (SELECT count(*) FILTER (total_labour_cost < 0) FROM fact_labour) AS negative_labour_cost,
           (SELECT count(*) FILTER (full_date > DATE '2025-05-31')
            FROM fact_transactions JOIN dim_date USING (date_id)) AS future_dated
    FROM fact_transactions
) ON COLUMNS(*) INTO NAME issue VALUE "count"
