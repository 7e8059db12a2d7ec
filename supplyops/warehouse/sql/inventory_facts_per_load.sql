-- The inventory fact as each load would build it in full.
-- uses: derived_inventory, monthly_loads, dim_date, hospital_keys, dim_product, supplier_keys
WITH curated AS (
    SELECT DISTINCT ON (load_no, inventory_id) *
    FROM derived_inventory JOIN monthly_loads ON landed_at < landed_before WHERE accepted ORDER BY precedence
)
SELECT inventory_id, (SELECT date_key FROM dim_date WHERE full_date = record_date) AS date_key,
    hospital_key, product_key, supplier_key, quantity_on_hand, reorder_level, safety_stock,
    try_cast(unit_cost::VARCHAR AS DECIMAL(10, 4)) AS unit_cost,
    try_cast(inventory_value::VARCHAR AS DECIMAL(14, 2)) AS inventory_value,
    last_restocked_dt, days_since_restock, restock_urgency_score, stock_status, is_critical_shortage, record_date,
    load_no
FROM curated
LEFT JOIN hospital_keys USING (hospital_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN supplier_keys USING (supplier_id)
WHERE record_date IS NOT NULL
