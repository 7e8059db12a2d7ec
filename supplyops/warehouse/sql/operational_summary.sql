-- Rounded figures are computed as whole hundredths.
-- uses: fact_inventory, fact_shipments
WITH stock AS (
    SELECT record_date AS kpi_date, hospital_key, count(*) AS skus, count(*) FILTER (stock_status = 'STOCKOUT') AS outs,
        count(*) FILTER (is_critical_shortage) AS short, sum(quantity_on_hand)::BIGINT AS units,
        sum(inventory_value)::DECIMAL(24, 2) AS worth, (20000 * (skus - outs) + skus) // (2 * skus) AS fill
    FROM fact_inventory GROUP BY 1, 2
), deliveries AS (
    SELECT ship_date AS kpi_date, hospital_key, count(*) AS n, count(*) FILTER (is_sla_met) AS met,
        sum(actual_transit_days) AS days, sum(shipment_cost)::DECIMAL(22, 2) AS cost,
        (20000 * met + n) // (2 * n) AS sla
    FROM fact_shipments WHERE actual_delivery_date IS NOT NULL GROUP BY 1, 2
)
SELECT kpi_date, hospital_key, skus AS total_skus, outs AS stockout_count, short AS critical_shortage_count,
    units AS total_units_on_hand, worth AS total_inventory_value, fill / 100 AS inventory_fill_rate_pct,
    ((20000 * outs + skus) // (2 * skus)) / 100 AS stockout_pct,
    n AS total_shipments, met AS on_time_count, n - met AS delayed_count,
    sign(days) * ((200 * abs(days) + n) // (2 * n)) / 100 AS avg_delivery_days, sla / 100 AS shipment_sla_pct,
    cost AS total_shipment_cost,
    ((4 * coalesce(fill, 0) + 6 * coalesce(sla, 0) + 5) // 10) / 100 AS operational_health_score
FROM stock FULL JOIN deliveries USING (kpi_date, hospital_key)
