SELECT * FROM {{alert_counts}}
