SELECT min(unit_price)::DOUBLE AS min_price, max(unit_price)::DOUBLE AS max_price,
       avg(unit_price) AS avg_price, min(quantity) AS min_qty, max(quantity) AS max_qty,
       round(sum(pence) / count(pence)) / 100 AS avg_transaction_value
FROM (SELECT *, quantity::HUGEINT * unit_price * 100 AS pence FROM fact_transactions)
