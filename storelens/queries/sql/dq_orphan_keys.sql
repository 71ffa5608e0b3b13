SELECT issue_type, missing_key, count(*) AS record_count, sum(amount)::DOUBLE AS amount_gbp,
       min(date_id) AS first_date_id, max(date_id) AS last_date_id
FROM {{_orphans}}
GROUP BY ALL
