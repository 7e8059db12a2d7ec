-- uses: stg_inventory, stg_shipments, stg_procurement, dim_hospital
WITH tests (model_name, test) AS (
    SELECT 'stg_inventory', unnest([
        ('inventory_id', 'not_null', count(*) - count(inventory_id)),
        ('hospital_id', 'not_null', count(*) - count(hospital_id)),
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('quantity_on_hand', 'not_null', count(*) - count(quantity_on_hand)),
        ('stock_status', 'not_null', count(*) - count(stock_status)),
        ('record_date', 'not_null', count(*) - count(record_date)),
        ('inventory_id', 'unique', count(DISTINCT inventory_id) FILTER (copies > 1)),
        ('hospital_id', 'relationships', count(hospital_id) FILTER (hospital_key IS NULL)),
        ('quantity_on_hand', 'accepted_range', count(*) FILTER (quantity_on_hand < 0)),
        ('stock_status', 'accepted_values', count(DISTINCT stock_status)
            FILTER (stock_status NOT IN ('STOCKOUT', 'CRITICAL_LOW', 'LOW', 'ADEQUATE', 'OVERSTOCK')))])
    FROM (SELECT *, count(*) OVER (PARTITION BY inventory_id) AS copies FROM stg_inventory)
    LEFT JOIN dim_hospital USING (hospital_id)
    UNION ALL
    SELECT 'stg_shipments', unnest([
        ('shipment_id', 'not_null', count(*) - count(shipment_id)),
        ('supplier_id', 'not_null', count(*) - count(supplier_id)),
        ('priority', 'not_null', count(*) - count(priority)),
        ('carrier', 'not_null', count(*) - count(carrier)),
        ('ship_date', 'not_null', count(*) - count(ship_date)),
        ('shipment_id', 'unique', count(DISTINCT shipment_id) FILTER (copies > 1)),
        ('priority', 'accepted_values', count(DISTINCT priority)
            FILTER (priority NOT IN ('CRITICAL', 'HIGH', 'STANDARD', 'LOW'))),
        ('delivery_performance', 'accepted_values', count(DISTINCT delivery_performance) FILTER (
            delivery_performance NOT IN ('EARLY', 'ON_TIME', 'SLIGHTLY_LATE', 'SIGNIFICANTLY_LATE', 'IN_TRANSIT')))])
    FROM (SELECT *, count(*) OVER (PARTITION BY shipment_id) AS copies FROM stg_shipments)
    UNION ALL
    SELECT 'stg_procurement', unnest([
        ('purchase_order_id', 'not_null', count(*) - count(purchase_order_id)),
        ('order_date', 'not_null', count(*) - count(order_date)),
        ('purchase_order_id', 'unique', count(DISTINCT purchase_order_id) FILTER (copies > 1)),
        ('po_status', 'accepted_values', count(DISTINCT po_status)
            FILTER (po_status NOT IN ('DRAFT', 'APPROVED', 'RECEIVED', 'CANCELLED')))])
    FROM (SELECT *, count(*) OVER (PARTITION BY purchase_order_id) AS copies FROM stg_procurement)
)
SELECT model_name, test[1] AS column_name, test[2] AS test_name, test[3] AS failures,
    if(failures = 0, 'PASS', 'FAIL') AS status
FROM tests
