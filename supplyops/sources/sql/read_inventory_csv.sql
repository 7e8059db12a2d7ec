-- uses: landed_values
SELECT file_name, f[1] AS item_id, f[2] AS item_name, f[3] AS category, f[4] AS hospital_id, f[5] AS supplier_id,
    try_cast(i[6] AS INT) AS quantity_on_hand, try_cast(i[7] AS INT) AS reorder_level,
    try_cast(i[8] AS INT) AS safety_stock, d[9] AS unit_cost, f[10] AS last_restocked_date, f[11] AS record_date
FROM landed_values WHERE entity = 'inventory'
