SELECT *, CASE
    WHEN item_id IS NULL THEN 'MISSING_ITEM_ID'
    WHEN hospital_id IS NULL THEN 'MISSING_HOSPITAL_ID'
    WHEN quantity_on_hand < 0 THEN 'NEGATIVE_QUANTITY'
    WHEN unit_cost < 0 THEN 'INVALID_UNIT_COST' END AS quarantine_reason
FROM inventory_raw
