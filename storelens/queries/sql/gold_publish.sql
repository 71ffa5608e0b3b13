SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS published
FROM (
    SELECT 'dq_nulls', table_name || '.' || column_name, null_count FROM {{dq_nulls}}
    UNION ALL SELECT 'dq_orphans', * FROM {{dq_orphans}}
    UNION ALL SELECT 'dq_duplicates', * FROM {{dq_duplicates}}
    UNION ALL SELECT 'dq_impossible_values', * FROM {{dq_impossible_values}}
) rules(check_name, rule_name, violations)
