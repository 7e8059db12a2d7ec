-- The shipment fact as each load would build it in full.
-- uses: staged_shipments_per_load, dim_date, hospital_keys, products_by_name, supplier_keys
SELECT shipment_id,
    (SELECT date_key FROM dim_date WHERE full_date = ship_date) AS ship_date_key,
    (SELECT date_key FROM dim_date WHERE full_date = actual_delivery_date) AS delivery_date_key,
    supplier_key, hospital_key, product_key, quantity_shipped, shipment_cost, cost_per_unit, freight_cost,
    planned_transit_days, actual_transit_days, delivery_delay_days, sla_threshold_days, priority, carrier,
    delivery_performance, is_sla_met, is_critical, ship_date, expected_delivery_date, actual_delivery_date, load_no
FROM staged_shipments_per_load
LEFT JOIN hospital_keys USING (hospital_id)
LEFT JOIN products_by_name USING (product_name)
LEFT JOIN supplier_keys USING (supplier_id)
