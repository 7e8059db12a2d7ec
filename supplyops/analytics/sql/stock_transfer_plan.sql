-- uses: current_positions, hospital_keys
WITH parties AS (
    FROM current_positions SEMI JOIN hospital_keys USING (hospital_id)
    WHERE regexp_matches(hospital_id, '\S') AND regexp_matches(product_id, '\S')
), givers AS (
    SELECT product_id, hospital_id, quantity_on_hand - greatest(3 * reorder_level::BIGINT, safety_stock, 0) AS amount,
        sum(amount) OVER (PARTITION BY product_id ORDER BY amount DESC, hospital_id) AS reach
    FROM parties WHERE stock_status = 'OVERSTOCK' AND quantity_on_hand > safety_stock
), takers AS (
    SELECT product_id, hospital_id, greatest(reorder_level, safety_stock)::BIGINT - quantity_on_hand AS amount,
        sum(amount) OVER (PARTITION BY product_id ORDER BY restock_urgency_score DESC, amount DESC, hospital_id)
            AS reach
    FROM parties WHERE is_critical_shortage AND greatest(reorder_level, safety_stock) > quantity_on_hand
)
SELECT product_id, g.hospital_id AS from_hospital_id, t.hospital_id AS to_hospital_id,
    (least(g.reach, t.reach) - greatest(g.reach - g.amount, t.reach - t.amount))::BIGINT AS units
FROM givers g JOIN takers t USING (product_id) WHERE units > 0
