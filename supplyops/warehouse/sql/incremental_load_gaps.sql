-- uses: fact_inventory, fact_inventory_incremental, fact_shipments, fact_shipments_incremental
WITH compared AS (
    SELECT 'inventory' AS entity, inventory_id AS record_id, load_no IS NULL AS rebuilt, record_date AS day,
        (quantity_on_hand, inventory_value, stock_status)::VARCHAR AS state
    FROM (FROM fact_inventory UNION ALL BY NAME FROM fact_inventory_incremental)
    UNION ALL
    SELECT 'shipments', shipment_id, load_no IS NULL, ship_date,
        (ship_date, actual_delivery_date, quantity_shipped)::VARCHAR
    FROM (FROM fact_shipments UNION ALL BY NAME FROM fact_shipments_incremental)
), sides AS (
    SELECT entity, record_id, rebuilt, max(day) AS day, list_sort(list(DISTINCT state)) AS states
    FROM compared GROUP BY ALL
)
SELECT entity, record_id,
    CASE WHEN l.states IS NULL THEN 'MISSING' WHEN r.states IS NULL THEN 'SURPLUS' ELSE 'STALE' END AS gap_type,
    coalesce(r.day, l.day) AS business_date
FROM (FROM sides WHERE NOT rebuilt) l FULL JOIN (FROM sides WHERE rebuilt) r USING (entity, record_id)
WHERE l.states IS DISTINCT FROM r.states
