SELECT count(*) AS transactions, sum(pence) / 100 AS total_sales,
       round(sum(pence) / count(pence)) / 100 AS avg_basket,
       round(sum(pence) / 100000) / 1000 AS total_sales_millions
FROM (SELECT quantity::HUGEINT * unit_price * 100 AS pence FROM fact_transactions)
