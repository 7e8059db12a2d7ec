-- uses: current_positions
SELECT hospital_id, product_id, product_name, category, supplier_id, record_date, stock_status, quantity_on_hand,
    safety_stock, restock_urgency_score
FROM current_positions WHERE is_critical_shortage
