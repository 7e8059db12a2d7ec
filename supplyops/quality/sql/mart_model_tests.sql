-- uses: fact_inventory, fact_shipments, operational_summary
WITH tests (model_name, test) AS (
    SELECT 'fact_inventory', unnest([
        ('inventory_id', 'not_null', count(*) - count(inventory_id)),
        ('date_key', 'not_null', count(*) - count(date_key)),
        ('hospital_key', 'not_null', count(*) - count(hospital_key)),
        ('product_key', 'not_null', count(*) - count(product_key)),
        ('inventory_id', 'unique', count(DISTINCT inventory_id) FILTER (copies > 1)),
        ('record_date', 'recency', if(max(record_date) >= DATE '2024-06-30', 0, 1))])
    FROM (SELECT *, count(*) OVER (PARTITION BY inventory_id) AS copies FROM fact_inventory)
    UNION ALL
    SELECT 'fact_shipments', unnest([
        ('shipment_id', 'not_null', count(*) - count(shipment_id)),
        ('ship_date_key', 'not_null', count(*) - count(ship_date_key)),
        ('supplier_key', 'not_null', count(*) - count(supplier_key)),
        ('shipment_id', 'unique', count(DISTINCT shipment_id) FILTER (copies > 1))])
    FROM (SELECT *, count(*) OVER (PARTITION BY shipment_id) AS copies FROM fact_shipments)
    UNION ALL
    SELECT 'operational_summary', unnest([
        ('kpi_date', 'not_null', count(*) - count(kpi_date)),
        ('operational_health_score', 'accepted_range',
            count(*) FILTER (operational_health_score NOT BETWEEN 0 AND 100))])
    FROM operational_summary
)
SELECT model_name, test[1] AS column_name, test[2] AS test_name, test[3] AS failures,
    if(failures = 0, 'PASS', 'FAIL') AS status
FROM tests
