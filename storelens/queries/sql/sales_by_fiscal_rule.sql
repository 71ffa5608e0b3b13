WITH lines AS (
    SELECT transaction_date AS sold_on, quantity * unit_price AS amount,
           transaction_date - dayofweek(transaction_date)::INT AS sunday
    FROM bronze_transactions
), ruled AS (
    SELECT 'RESET' AS week_rule, *,
           if(sunday < DATE '2024-01-01', 1, (dayofyear(sunday) - 1) // 7 + 1) AS week_no
    FROM lines WHERE sold_on >= DATE '2024-01-01'
    UNION ALL
    SELECT 'RUNNING', *, (sold_on - DATE '2023-01-01') // 7 + 1
    FROM lines WHERE sold_on >= DATE '2023-01-01'
)
SELECT week_rule, year(sold_on)::INT AS year, week_no::INT AS fiscal_week,
       min(sold_on) AS first_date, max(sold_on) AS last_date, count(*) AS line_count,
       sum(amount)::DOUBLE AS net_sales
FROM ruled
GROUP BY ALL
