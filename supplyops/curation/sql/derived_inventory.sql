-- Every raw count with the curated columns. Among the accepted counts of an id, the lowest precedence wins.
-- uses: inventory_verdicts, date_spellings
WITH counts AS (
    SELECT concat_ws('-', upper(trim(item_id, ' ')), upper(trim(r.hospital_id, ' ')), replace(r.record_date, '-', ''))
            AS inventory_id,
        upper(trim(item_id, ' ')) AS product_id,
        upper(trim(item_name, ' ')) AS product_name,
        upper(trim(r.category, ' ')) AS category,
        upper(trim(r.hospital_id, ' ')) AS hospital_id,
        upper(trim(r.supplier_id, ' ')) AS supplier_id,
        coalesce(r.quantity_on_hand, 0) AS quantity_on_hand,
        coalesce(r.reorder_level, 10) AS reorder_level,
        coalesce(r.safety_stock, 5) AS safety_stock,
        coalesce(r.unit_cost, 0) AS unit_cost,
        coalesce(restocked.iso, restocked.padded) AS last_restocked_dt,
        coalesce(counted.iso, counted.padded) AS record_date,
        r AS raw
    FROM inventory_verdicts r
    LEFT JOIN date_spellings counted ON counted.text = r.record_date
    LEFT JOIN date_spellings restocked ON restocked.text = r.last_restocked_date
)
SELECT * EXCLUDE (raw),
    CASE WHEN quantity_on_hand = 0 THEN 'STOCKOUT'
        WHEN quantity_on_hand < safety_stock THEN 'CRITICAL_LOW'
        WHEN quantity_on_hand < reorder_level THEN 'LOW'
        WHEN quantity_on_hand > 3 * reorder_level::BIGINT THEN 'OVERSTOCK'
        ELSE 'ADEQUATE' END AS stock_status,
    (record_date - last_restocked_dt)::INT AS days_since_restock,
    round(quantity_on_hand * unit_cost::VARCHAR::DECIMAL(28, 12), 2)::VARCHAR::DOUBLE AS inventory_value,
    stock_status IN ('STOCKOUT', 'CRITICAL_LOW') AS is_critical_shortage,
    CASE stock_status WHEN 'STOCKOUT' THEN 100 WHEN 'CRITICAL_LOW' THEN 80 WHEN 'LOW' THEN 50 ELSE 10 END
        AS restock_urgency_score,
    '2024-06-30' AS etl_run_date,
    raw.landed_at,
    raw.quarantine_reason IS NULL AS accepted,
    row_number() OVER (ORDER BY record_date - last_restocked_dt NULLS LAST, raw.landed_at DESC, raw) AS precedence
FROM counts
