SELECT n.store_id, n.store_name, n.region, format AS store_format, size_sqft AS store_size_sqft,
       manager_email, opening_date AS open_date,
       CASE WHEN o.store_id IS NULL THEN 'INSERTED'
            WHEN (n.store_name, n.region, format, size_sqft, opening_date) IS DISTINCT FROM
                 (o.store_name, o.region, o.store_format, o.store_size_sqft, o.open_date)
                THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS action
FROM (SELECT DISTINCT * FROM bronze_store) n LEFT JOIN dim_store o ON n.store_id = o.store_id
UNION ALL
SELECT *, 'RETAINED' FROM dim_store ANTI JOIN bronze_store USING (store_id)
