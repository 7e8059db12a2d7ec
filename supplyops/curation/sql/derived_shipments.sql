-- Every raw line with the curated columns. Among the accepted lines of an id, the lowest precedence wins.
-- uses: shipment_verdicts, date_spellings, supplier_name_ids
SELECT id AS shipment_id,
    ids.supplier_id,
    upper(trim(vendor, ' ')) AS supplier_name,
    'HOSP-' || upper(regexp_replace(country, '[^A-Za-z]', '', 'g')[:4]) AS hospital_id,
    country AS destination_country,
    upper(trim(shipment_mode, ' ')) AS carrier,
    upper(trim(item_description, ' ')) AS product_name,
    upper(trim(product_group, ' ')) AS product_group_raw,
    CASE WHEN product_group_raw = 'ARV' THEN 'CRITICAL'
        WHEN product_group_raw IN ('HRDT', 'ANTIM') THEN 'HIGH'
        WHEN product_group_raw IN ('MRDT', 'ACT') THEN 'STANDARD'
        ELSE 'LOW' END AS priority,
    CASE priority WHEN 'CRITICAL' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'STANDARD' THEN 5 ELSE 7 END AS sla_threshold_days,
    coalesce(sent.named, sent.slashed, sent.iso) AS ship_date,
    coalesce(due.named, due.slashed, due.iso) AS expected_delivery_date,
    coalesce(arrived.named, arrived.slashed, arrived.iso) AS actual_delivery_date,
    (expected_delivery_date - ship_date)::INT AS planned_transit_days,
    (actual_delivery_date - ship_date)::INT AS actual_transit_days,
    (actual_delivery_date - expected_delivery_date)::INT AS delivery_delay_days,
    delivery_delay_days <= 0 AS is_sla_met,
    CASE WHEN delivery_delay_days IS NULL THEN 'IN_TRANSIT'
        WHEN delivery_delay_days < 0 THEN 'EARLY'
        WHEN delivery_delay_days = 0 THEN 'ON_TIME'
        WHEN delivery_delay_days <= 2 THEN 'SLIGHTLY_LATE'
        ELSE 'SIGNIFICANTLY_LATE' END AS delivery_performance,
    coalesce(lower(first_line_designation) = 'true', false) AS is_critical,
    coalesce(line_item_quantity, 0) AS quantity_shipped,
    coalesce(line_item_value, 0) AS shipment_cost,
    coalesce(unit_price, 0) AS cost_per_unit,
    coalesce(freight_cost_usd, 0) AS freight_cost,
    managed_by, fulfill_via, vendor_inco_term, sub_classification, molecule_test_type, brand, dosage, dosage_form,
    manufacturing_site, unit_of_measure_per_pack, pack_price, weight_kilograms, line_item_insurance_usd,
    '2024-06-30' AS etl_run_date,
    landed_at,
    quarantine_reason IS NULL AS accepted,
    row_number() OVER (ORDER BY actual_delivery_date DESC NULLS LAST, landed_at DESC, r) AS precedence
FROM shipment_verdicts r
LEFT JOIN supplier_name_ids ids ON ids.name = vendor
LEFT JOIN date_spellings sent ON sent.text = po_sent_to_vendor_date
LEFT JOIN date_spellings due ON due.text = scheduled_delivery_date
LEFT JOIN date_spellings arrived ON arrived.text = delivered_to_client_date
