SELECT DISTINCT * FROM dim_date
