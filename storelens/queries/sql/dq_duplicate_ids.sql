WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY line) AS copy_no FROM fact_transactions line
)
SELECT transaction_id, count(*) AS row_count, count(*) FILTER (copy_no = 1) AS version_count,
       CASE version_count WHEN 1 THEN 'COPY' WHEN row_count THEN 'CONFLICT' ELSE 'MIXED' END AS kind,
       coalesce(sum(quantity * unit_price) FILTER (copy_no > 1), 0)::DOUBLE AS inflated_sales_gbp
FROM copies
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
