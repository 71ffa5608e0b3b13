WITH labels (table_name, column_name, spelling) AS (
    SELECT 'dim_store', 'region', region FROM dim_store
    UNION ALL SELECT 'dim_store', 'store_format', store_format FROM dim_store
    UNION ALL SELECT 'dim_product', 'category', category FROM dim_product
    UNION ALL SELECT 'dim_product', 'subcategory', subcategory FROM dim_product
    UNION ALL SELECT 'fact_shrinkage', 'cause_code', cause_code FROM fact_shrinkage
    UNION ALL SELECT 'fact_shrinkage', 'detected_by', detected_by FROM fact_shrinkage
), spellings AS (
    SELECT *, count(*) AS row_count,
           translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS label
    FROM labels WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, spelling, row_count,
       first(spelling) OVER (PARTITION BY table_name, column_name, label
                             ORDER BY row_count DESC, spelling) AS usual_spelling
FROM spellings
QUALIFY spelling <> usual_spelling
