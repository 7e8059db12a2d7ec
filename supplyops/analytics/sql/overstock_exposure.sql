-- uses: stg_inventory, current_positions
WITH counts AS (
    SELECT DISTINCT ON (hospital_id, product_id, record_date) hospital_id, product_id, record_date, stock_status
    FROM stg_inventory WHERE record_date <= DATE '2024-06-30' ORDER BY inventory_id DESC
), spells AS (
    SELECT hospital_id, product_id, min(record_date) AS overstock_since FROM counts c
    WHERE NOT EXISTS (FROM counts later WHERE later.hospital_id = c.hospital_id AND later.product_id = c.product_id
        AND later.record_date >= c.record_date AND later.stock_status <> 'OVERSTOCK')
    GROUP BY 1, 2
)
SELECT hospital_id, product_id, category, record_date, quantity_on_hand,
    quantity_on_hand - 3 * reorder_level::BIGINT AS excess_units,
    (excess_units * unit_cost)::DECIMAL(24, 4) AS excess_value, overstock_since,
    (record_date - overstock_since)::INT AS days_overstocked
FROM current_positions JOIN spells USING (hospital_id, product_id)
