-- Every viewer is paired with every row they may see, and the panels are computed from those pairs.
-- uses: row_level_security, stg_inventory, stg_shipments, current_positions, operational_summary, hospital_keys
WITH sight AS (
    SELECT principal_name, hospital_key AS seen
    FROM row_level_security JOIN (SELECT hospital_key FROM hospital_keys UNION ALL SELECT NULL)
        ON access_level = 'ALL' OR (access_level = 'HOSPITAL' AND hospital_key = md5(upper(principal_name)))
), counts AS (
    FROM stg_inventory LEFT JOIN hospital_keys USING (hospital_id) JOIN sight ON seen IS NOT DISTINCT FROM hospital_key
), positions AS (
    FROM counts SEMI JOIN current_positions USING (inventory_id)
), panels (principal_name, panel, hospital_id, item, measure) AS (
    SELECT principal_name, 'critical_shortage_alerts', hospital_id, product_id, quantity_on_hand::DOUBLE
    FROM positions WHERE is_critical_shortage
    UNION ALL
    SELECT principal_name, 'stock_matrix', hospital_id, category, 100 * avg((stock_status <> 'STOCKOUT')::INT)
    FROM counts GROUP BY 1, 3, 4
    UNION ALL
    SELECT principal_name, 'top_restock_urgency', NULL, product_id, sum(restock_urgency_score) AS total
    FROM positions GROUP BY 1, 4
    QUALIFY row_number() OVER (PARTITION BY principal_name ORDER BY total DESC, product_id) <= 10
    UNION ALL
    SELECT principal_name, 'daily_fill_rate_trend', NULL, record_date::VARCHAR,
        100 * avg((stock_status <> 'STOCKOUT')::INT)
    FROM counts WHERE record_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY 1, 4
    UNION ALL
    SELECT principal_name, 'delayed_by_carrier', NULL, carrier, count(*) FILTER (NOT is_sla_met)
    FROM stg_shipments LEFT JOIN hospital_keys USING (hospital_id) JOIN sight ON seen IS NOT DISTINCT FROM hospital_key
    WHERE actual_delivery_date IS NOT NULL GROUP BY 1, 4
    UNION ALL
    SELECT principal_name, 'operational_summary', hospital_id, kpi_date::VARCHAR, operational_health_score
    FROM operational_summary LEFT JOIN hospital_keys USING (hospital_key)
    JOIN sight ON seen IS NOT DISTINCT FROM hospital_key
)
FROM panels
