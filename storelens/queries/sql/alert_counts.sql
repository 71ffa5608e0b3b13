SELECT count(*) AS total, count(*) FILTER (alert_level = 'CRITICAL') AS critical,
       count(*) FILTER (alert_level = 'HIGH') AS high,
       count(*) FILTER (alert_level = 'ELEVATED') AS elevated
FROM {{static_zscore_alerts}}
