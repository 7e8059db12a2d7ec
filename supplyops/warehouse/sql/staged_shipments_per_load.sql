-- The staged shipments as each load sees them. The last load sees all of the feed.
-- uses: derived_shipments, monthly_loads
WITH curated AS (
    SELECT DISTINCT ON (load_no, shipment_id) *
    FROM derived_shipments JOIN monthly_loads ON landed_at < landed_before WHERE accepted ORDER BY precedence
)
SELECT upper(trim(shipment_id, ' ')) AS shipment_id, supplier_id, supplier_name, hospital_id,
    upper(trim(destination_country, ' ')) AS destination_country, ship_date, expected_delivery_date,
    actual_delivery_date, priority, carrier, delivery_performance, product_name, product_group_raw AS product_group,
    quantity_shipped,
    try_cast(shipment_cost::VARCHAR AS DECIMAL(12, 2)) AS shipment_cost,
    try_cast(cost_per_unit::VARCHAR AS DECIMAL(10, 4)) AS cost_per_unit,
    try_cast(freight_cost::VARCHAR AS DECIMAL(12, 2)) AS freight_cost,
    planned_transit_days, actual_transit_days, delivery_delay_days, sla_threshold_days, is_sla_met, is_critical,
    etl_run_date, load_no
FROM curated WHERE carrier NOT IN ('N/A', 'TBD', 'UNKNOWN')
