SELECT count(*) AS total_transactions, count(DISTINCT store_id) AS stores,
       count(DISTINCT product_id) AS products, sum(quantity * unit_price)::DOUBLE AS total_sales_gbp,
       min(date_id) AS from_date, max(date_id) AS to_date
FROM fact_transactions
