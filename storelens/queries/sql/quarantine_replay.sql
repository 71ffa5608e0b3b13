WITH lines AS (
    SELECT *, EXISTS (FROM dim_store s WHERE s.store_id = t.store_id) AS had_store,
           EXISTS (FROM dim_product p WHERE p.product_id = t.product_id) AS had_product,
           EXISTS (FROM bronze_store s WHERE s.store_id = t.store_id) AS new_store,
           EXISTS (FROM bronze_product p WHERE p.product_id = t.product_id) AS new_product
    FROM bronze_transactions t
)
SELECT transaction_id, store_id, product_id, transaction_date, quantity,
       unit_price::DOUBLE AS unit_price,
       CASE WHEN had_store THEN 'PRODUCT' WHEN had_product THEN 'STORE' ELSE 'BOTH' END AS held_for,
       if((had_store OR new_store) AND (had_product OR new_product), 'RELEASED', 'STILL_HELD')
           AS status
FROM lines
WHERE NOT (had_store AND had_product)
