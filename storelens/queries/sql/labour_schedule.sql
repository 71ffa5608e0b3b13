SELECT store_id, date_id,
       round(store_size_sqft::BIGINT * if(is_weekend, 13, 10) / 500) / 10 + 0 AS hours_scheduled
FROM (SELECT *, unnest((SELECT list(DISTINCT date_id) FROM dim_date)) AS date_id FROM dim_store)
JOIN {{_days}} USING (date_id)
