SELECT issues.issue_type, count(orphans.issue_type) AS record_count
FROM (
    VALUES ('transaction_store'), ('transaction_product'), ('transaction_date'), ('shrinkage_store')
) issues(issue_type)
LEFT JOIN {{_orphans}} orphans ON issues.issue_type = orphans.issue_type
GROUP BY ALL
