-- uses: landed_values
SELECT file_name, f[1] AS id, f[2] AS project_code, f[3] AS pq_number, f[4] AS po_so_number, f[5] AS asn_dn_number,
    f[6] AS country, f[7] AS managed_by, f[8] AS fulfill_via, f[9] AS vendor_inco_term, f[10] AS shipment_mode,
    f[11] AS pq_first_sent_to_client_date, f[12] AS po_sent_to_vendor_date, f[13] AS scheduled_delivery_date,
    f[14] AS delivered_to_client_date, f[15] AS delivery_recorded_date, f[16] AS product_group,
    f[17] AS sub_classification, f[18] AS vendor, f[19] AS item_description, f[20] AS molecule_test_type,
    f[21] AS brand, f[22] AS dosage, f[23] AS dosage_form, try_cast(i[24] AS INT) AS unit_of_measure_per_pack,
    try_cast(i[25] AS INT) AS line_item_quantity, d[26] AS line_item_value, d[27] AS pack_price, d[28] AS unit_price,
    f[29] AS manufacturing_site, f[30] AS first_line_designation, d[31] AS weight_kilograms,
    d[32] AS freight_cost_usd, d[33] AS line_item_insurance_usd
FROM landed_values WHERE entity = 'shipments'
