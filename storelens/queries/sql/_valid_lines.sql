SELECT *, quantity * unit_price AS amount
FROM fact_transactions
WHERE quantity > 0 AND unit_price > 0 AND quantity * unit_price <= 10000
