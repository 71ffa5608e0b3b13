SELECT *, findings = 0 AS passed
FROM (
    SELECT check_name, count(*), sum(violations)::BIGINT FROM {{gold_publish}} GROUP BY ALL
    UNION ALL
    SELECT 'dq_date_gaps', count(*), count(*) FROM {{dq_date_gaps}}
    UNION ALL
    SELECT 'dq_store_coverage', count(*), count(*) FILTER (coverage_pct < 90)
    FROM {{dq_store_coverage}}
    UNION ALL
    SELECT 'dq_labour_sanity', count(*), count(*) FROM {{dq_labour_sanity}}
    UNION ALL
    SELECT 'dq_summary', count(*), 0 FROM {{dq_summary}}
) reports(report, result_rows, findings)
