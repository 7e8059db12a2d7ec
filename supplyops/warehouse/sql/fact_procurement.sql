-- uses: stg_procurement, dim_date, hospital_keys, products_by_name, supplier_keys
SELECT purchase_order_id, (SELECT date_key FROM dim_date WHERE full_date = order_date) AS order_date_key,
    supplier_key, hospital_key, product_key, quantity_ordered, unit_price, total_order_value, budget_amount,
    cost_variance_pct, lead_time_days, po_status, approval_level, is_sla_met, order_date
FROM stg_procurement
LEFT JOIN hospital_keys USING (hospital_id)
LEFT JOIN products_by_name USING (product_name)
LEFT JOIN supplier_keys USING (supplier_id)
