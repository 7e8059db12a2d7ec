-- uses: stg_inventory, delivered_shipments, stg_procurement, supplier_reliability
WITH rates AS (
    SELECT (SELECT 100 * avg((stock_status <> 'STOCKOUT')::INT) FROM stg_inventory) AS fill,
        (SELECT 100 * avg(is_sla_met::INT) FROM delivered_shipments) AS sla
), figures (kpi_name, kpi_value, target, lowest, highest) AS (
    SELECT 'inventory_fill_rate_pct', fill, 95, 95, NULL FROM rates
    UNION ALL SELECT 'stockout_pct', 100 - fill, 2, NULL, 2 FROM rates
    UNION ALL SELECT 'shipment_sla_pct', sla, 90, 90, NULL FROM rates
    UNION ALL SELECT 'avg_delivery_days', avg(actual_transit_days), 5, NULL, 5 FROM delivered_shipments
    UNION ALL SELECT 'supplier_reliability', favg(reliability_score), 85, 85, NULL FROM supplier_reliability
    UNION ALL
    SELECT 'cost_variance_pct', 100 * (sum(total_order_value) - sum(budget_amount)) / nullif(sum(budget_amount), 0),
        5, -5, 5
    FROM stg_procurement
    UNION ALL SELECT 'operational_health_score', 0.4 * coalesce(fill, 0) + 0.6 * coalesce(sla, 0), 88, 88, NULL
    FROM rates
)
SELECT kpi_name, kpi_value, target::DOUBLE AS target_value,
    CASE WHEN kpi_value IS NULL THEN 'NO_DATA'
        WHEN kpi_name = 'inventory_fill_rate_pct' AND kpi_value < 90 THEN 'ALERT'
        WHEN kpi_name = 'cost_variance_pct' AND kpi_value > 10 THEN 'ALERT'
        WHEN kpi_value < lowest OR kpi_value > highest THEN 'MISSED'
        ELSE 'MET' END AS status
FROM figures
