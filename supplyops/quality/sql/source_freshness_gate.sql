-- uses: derived_inventory, derived_shipments, derived_procurement
WITH survivors (entity, landed_at) AS (
    SELECT 'inventory', arg_min(landed_at, precedence) FROM derived_inventory WHERE accepted GROUP BY inventory_id
    UNION ALL
    SELECT 'shipments', arg_min(landed_at, precedence) FROM derived_shipments WHERE accepted GROUP BY shipment_id
    UNION ALL
    SELECT 'procurement', arg_min(landed_at, precedence) FROM derived_procurement WHERE accepted
    GROUP BY purchase_order_id
    UNION ALL SELECT unnest(['inventory', 'shipments', 'procurement']), NULL
), checks AS (
    SELECT check_date, entity, last_loaded_at,
        (epoch_us(check_date + INTERVAL 3 HOUR) - epoch_us(last_loaded_at)) / 3600000000 AS age_hours,
        CASE WHEN age_hours IS NULL THEN 'MISSING' WHEN age_hours > 49 THEN 'ERROR' WHEN age_hours > 25 THEN 'WARN'
            ELSE 'PASS' END AS status
    FROM (SELECT entity, max(landed_at) AS last_loaded_at, unnest([DATE '2024-07-01', DATE '2024-07-02']) AS check_date
        FROM survivors GROUP BY 1)
)
SELECT *, bool_and(status IN ('PASS', 'WARN')) OVER (PARTITION BY check_date) AS gate_passed FROM checks
