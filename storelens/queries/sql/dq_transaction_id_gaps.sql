WITH ids AS (
    SELECT transaction_id AS id, count(*) - 1 AS reused,
           lead(transaction_id) OVER (ORDER BY transaction_id) - transaction_id - 1 AS missing
    FROM (SELECT DISTINCT * FROM fact_transactions) WHERE transaction_id >= 0
    GROUP BY transaction_id
), balances AS (
    SELECT *, sum(missing - reused) OVER (ORDER BY id) AS owed FROM ids
), gaps AS (
    SELECT *, greatest(owed - greatest(max(owed) OVER (
        ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0), 0) AS short
    FROM balances QUALIFY missing > 0
), settled AS (
    SELECT *, least(short, greatest(
        (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_transactions)
         WHERE (transaction_id >= 0) IS NOT TRUE) - sum(short) OVER (ORDER BY short, id) + short, 0
    )) AS blank
    FROM gaps
)
SELECT id + 1 AS first_missing_id, id + missing AS last_missing_id, missing AS missing_ids,
       (missing - short)::BIGINT AS reused_ids, blank::BIGINT AS blank_ids,
       (short - blank)::BIGINT AS unexplained_ids
FROM settled
