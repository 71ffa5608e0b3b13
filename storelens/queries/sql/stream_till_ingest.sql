SELECT file_name, count(line_no) - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
       coalesce(sum(try_cast(net_sales_value AS DECIMAL(10, 2))) FILTER (reason IS NULL), 0)::DOUBLE
           AS till_total_gbp
FROM (SELECT DISTINCT file_name FROM till_export) LEFT JOIN {{_till_records}} USING (file_name)
GROUP BY ALL
