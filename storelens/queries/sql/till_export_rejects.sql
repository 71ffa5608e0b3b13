SELECT file_name, line_no, reason, bad_column, line_text
FROM {{_till_records}}
WHERE reason IS NOT NULL
