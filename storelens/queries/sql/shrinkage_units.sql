SELECT shrinkage_id, product_id, shrinkage_value::DOUBLE AS shrinkage_value,
       unit_cost::DOUBLE AS unit_cost, if(units < 1, 1, units) AS estimated_units
FROM (
    SELECT *, (shrinkage_value * 100)::BIGINT // if(unit_cost < 0.1, 10, unit_cost * 100)::BIGINT
                  AS units
    FROM fact_shrinkage LEFT JOIN dim_product USING (product_id)
)
