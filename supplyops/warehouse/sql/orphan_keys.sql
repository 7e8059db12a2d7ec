-- uses: stg_inventory, stg_shipments, stg_procurement, dim_hospital, hospital_keys, supplier_keys, dim_product
WITH staged AS (
    SELECT 'fact_inventory' AS fact_name, record_date AS day, hospital_id, supplier_id, product_id AS product,
        product_id IN (SELECT product_id FROM dim_product) AS product_found
    FROM stg_inventory
    UNION ALL
    SELECT 'fact_shipments', ship_date, hospital_id, supplier_id, product_name,
        product_name IN (SELECT product_name FROM dim_product)
    FROM stg_shipments
    UNION ALL
    SELECT 'fact_procurement', order_date, hospital_id, supplier_id, product_name,
        product_name IN (SELECT product_name FROM dim_product)
    FROM stg_procurement
), orphans AS (
    SELECT fact_name, day, 'dim_hospital' AS dimension_name, hospital_id AS natural_key,
        if(hospital_id IN (SELECT hospital_id FROM dim_hospital), 'INACTIVE', 'UNKNOWN') AS reason
    FROM staged ANTI JOIN hospital_keys USING (hospital_id)
    UNION ALL
    SELECT fact_name, day, 'dim_supplier', supplier_id, 'UNKNOWN'
    FROM staged ANTI JOIN supplier_keys USING (supplier_id)
    UNION ALL
    SELECT fact_name, day, 'dim_product', product, 'UNKNOWN' FROM staged WHERE product_found IS NOT TRUE
)
SELECT fact_name, dimension_name, natural_key, reason, count(*) AS row_count, min(day) AS first_date,
    max(day) AS last_date
FROM orphans WHERE natural_key IS NOT NULL GROUP BY ALL
