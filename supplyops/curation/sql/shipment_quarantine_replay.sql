-- uses: derived_shipments
SELECT DISTINCT ON (shipment_id) shipment_id, supplier_id, hospital_id, priority, ship_date, expected_delivery_date,
    actual_delivery_date, delivery_performance, quantity_shipped, shipment_cost, NOT accepted AS is_recovered
FROM derived_shipments
WHERE shipment_id IS NOT NULL AND supplier_name IS NOT NULL
    AND ship_date IS NOT NULL AND expected_delivery_date IS NOT NULL
ORDER BY precedence
