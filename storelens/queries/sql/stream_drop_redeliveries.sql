SELECT DISTINCT * EXCLUDE (load_timestamp, data_quality_flag)
       REPLACE (unit_price::DOUBLE AS unit_price, net_sales_value::DOUBLE AS net_sales_value)
FROM bronze_transactions
