-- uses: inventory_verdicts, shipment_verdicts, procurement_verdicts, date_spellings
WITH valid_dates AS (SELECT text FROM date_spellings WHERE coalesce(iso, slashed) IS NOT NULL),
reasons (entity, names) AS (VALUES
    ('inventory', ['MISSING_ITEM_ID', 'MISSING_HOSPITAL_ID', 'NEGATIVE_QUANTITY', 'INVALID_UNIT_COST']),
    ('shipments', ['MISSING_SHIPMENT_ID', 'MISSING_VENDOR', 'INVALID_SHIP_DATE', 'INVALID_SCHED_DATE']),
    ('procurement', ['MISSING_ORDER_ID', 'MISSING_PRODUCT', 'INVALID_QUANTITY'])
), verdicts (entity, first_reason, landed_at, broken) AS (
    SELECT 'inventory', quarantine_reason, landed_at,
        [item_id IS NULL, hospital_id IS NULL, quantity_on_hand < 0, unit_cost < 0]
    FROM inventory_verdicts
    UNION ALL
    SELECT 'shipments', quarantine_reason, landed_at, [id IS NULL, vendor IS NULL, sent.text IS NULL, due.text IS NULL]
    FROM shipment_verdicts
    LEFT JOIN valid_dates sent ON sent.text = po_sent_to_vendor_date
    LEFT JOIN valid_dates due ON due.text = scheduled_delivery_date
    UNION ALL
    SELECT 'procurement', quarantine_reason, landed_at,
        [order_id IS NULL, product_name IS NULL, order_item_quantity <= 0]
    FROM procurement_verdicts
)
SELECT entity, name AS quarantine_reason, count(*) FILTER (first_reason = name) AS quarantined_count,
    count(*) FILTER (broken[place]) AS violation_count, min(landed_at) FILTER (broken[place]) AS first_landed_at,
    max(landed_at) FILTER (broken[place]) AS last_landed_at
FROM (SELECT entity, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM reasons)
LEFT JOIN verdicts USING (entity) GROUP BY 1, 2
