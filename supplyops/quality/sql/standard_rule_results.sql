-- The standard rules of all three feeds, on both stages.
-- uses: derived_inventory, derived_shipments, derived_procurement
WITH inventory AS (
    SELECT 'INCOMING' AS stage, * FROM derived_inventory
    UNION ALL (SELECT DISTINCT ON (inventory_id) 'CURATED', * FROM derived_inventory WHERE accepted ORDER BY precedence)
), shipments AS (
    SELECT 'INCOMING' AS stage, * FROM derived_shipments
    UNION ALL (SELECT DISTINCT ON (shipment_id) 'CURATED', * FROM derived_shipments WHERE accepted ORDER BY precedence)
), procurement AS (
    SELECT 'INCOMING' AS stage, * FROM derived_procurement
    UNION ALL
    (SELECT DISTINCT ON (purchase_order_id) 'CURATED', * FROM derived_procurement WHERE accepted ORDER BY precedence)
), counted AS (
    SELECT 'inventory' AS entity, stage, count(*) AS total, max(landed_at) AS newest, [
        count(*) - count(inventory_id), count(*) - count(hospital_id), count(*) - count(product_id),
        count(*) - count(DISTINCT [inventory_id]), count(*) FILTER (quantity_on_hand < 0),
        count(*) FILTER (unit_cost < 0),
        count(*) FILTER (stock_status NOT IN ('STOCKOUT', 'CRITICAL_LOW', 'LOW', 'ADEQUATE', 'OVERSTOCK'))] AS failed
    FROM inventory GROUP BY stage
    UNION ALL
    SELECT 'shipments', stage, count(*), max(landed_at), [
        count(*) - count(shipment_id), count(*) - count(supplier_id), count(*) - count(ship_date),
        count(*) - count(DISTINCT [shipment_id]),
        count(*) FILTER (priority NOT IN ('CRITICAL', 'HIGH', 'STANDARD', 'LOW')),
        count(*) FILTER (shipment_cost < 0), count(*) - count(carrier)]
    FROM shipments GROUP BY stage
    UNION ALL
    SELECT 'procurement', stage, count(*), max(landed_at), [
        count(*) - count(purchase_order_id), count(*) - count(order_date),
        count(*) - count(DISTINCT [purchase_order_id]), count(*) FILTER (quantity_ordered < 1),
        count(*) FILTER (po_status NOT IN ('DRAFT', 'APPROVED', 'RECEIVED', 'CANCELLED'))]
    FROM procurement GROUP BY stage
), rules (entity, rule_id, rule_type, severity, checked) AS (VALUES
    ('inventory', 'INV_001', 'NULL_CHECK', 'ERROR', 'inventory_id'),
    ('inventory', 'INV_002', 'NULL_CHECK', 'ERROR', 'hospital_id'),
    ('inventory', 'INV_003', 'NULL_CHECK', 'ERROR', 'product_id'),
    ('inventory', 'INV_004', 'DUPLICATE', 'ERROR', 'inventory_id'),
    ('inventory', 'INV_005', 'RANGE', 'ERROR', 'quantity_on_hand'),
    ('inventory', 'INV_006', 'RANGE', 'WARN', 'unit_cost'),
    ('inventory', 'INV_007', 'ACCEPTED_VALUES', 'ERROR', 'stock_status'),
    ('inventory', 'INV_008', 'FRESHNESS', 'WARN', 'landed_at'),
    ('shipments', 'SHP_001', 'NULL_CHECK', 'ERROR', 'shipment_id'),
    ('shipments', 'SHP_002', 'NULL_CHECK', 'ERROR', 'supplier_id'),
    ('shipments', 'SHP_003', 'NULL_CHECK', 'ERROR', 'ship_date'),
    ('shipments', 'SHP_004', 'DUPLICATE', 'ERROR', 'shipment_id'),
    ('shipments', 'SHP_005', 'ACCEPTED_VALUES', 'ERROR', 'priority'),
    ('shipments', 'SHP_006', 'RANGE', 'WARN', 'shipment_cost'),
    ('shipments', 'SHP_007', 'NULL_CHECK', 'WARN', 'carrier'),
    ('shipments', 'SHP_008', 'FRESHNESS', 'WARN', 'landed_at'),
    ('procurement', 'PRC_001', 'NULL_CHECK', 'ERROR', 'purchase_order_id'),
    ('procurement', 'PRC_002', 'NULL_CHECK', 'ERROR', 'order_date'),
    ('procurement', 'PRC_003', 'DUPLICATE', 'ERROR', 'purchase_order_id'),
    ('procurement', 'PRC_004', 'RANGE', 'ERROR', 'quantity_ordered'),
    ('procurement', 'PRC_005', 'ACCEPTED_VALUES', 'WARN', 'po_status'),
    ('procurement', 'PRC_006', 'FRESHNESS', 'WARN', 'landed_at')
), results AS (
    SELECT *, coalesce(total, 0) AS total_records,
        CASE WHEN rule_type <> 'FRESHNESS' THEN coalesce(failed[rule_id[5:]::INT], 0)
            WHEN newest >= TIMESTAMP '2024-07-01 03:00:00' - INTERVAL 25 HOUR THEN 0 ELSE 1 END AS failed_records,
        if(rule_type = 'FRESHNESS', 1, greatest(total_records, 1)) AS judged
    FROM (SELECT *, unnest(['INCOMING', 'CURATED']) AS stage FROM rules) LEFT JOIN counted USING (entity, stage)
)
SELECT stage, rule_id, rule_type, severity, total_records, failed_records,
    ((20000 * (judged - failed_records) + judged) // (2 * judged)) / 100 AS pass_rate,
    CASE WHEN failed_records = 0 THEN 'PASS' WHEN severity = 'ERROR' THEN 'FAIL' ELSE 'WARN' END AS status,
    entity, '2024-06-30' AS run_date,
    format('{} on {}: {} of {} failed', rule_type, checked, failed_records, judged) AS details
FROM results
