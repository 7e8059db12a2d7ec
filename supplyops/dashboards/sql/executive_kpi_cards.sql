-- uses: fact_inventory, fact_shipments, dim_hospital
WITH facts AS (
    SELECT date_trunc('month', record_date)::DATE AS month_start, hospital_key, stock_status, is_critical_shortage
    FROM fact_inventory
    UNION ALL BY NAME
    SELECT date_trunc('month', ship_date)::DATE AS month_start, hospital_key, is_sla_met
    FROM fact_shipments WHERE actual_delivery_date IS NOT NULL
)
SELECT grouping(month_start) = 1 AS all_months, grouping(hospital_region) = 1 AS all_regions, month_start,
    hospital_region, 100 * avg((stock_status <> 'STOCKOUT')::INT) AS inventory_fill_rate_pct,
    100 * avg(is_sla_met::INT) AS shipment_sla_pct, count(*) FILTER (is_critical_shortage) AS critical_shortage_count,
    0.4 * coalesce(inventory_fill_rate_pct, 0) + 0.6 * coalesce(shipment_sla_pct, 0) AS operational_health_score
FROM facts LEFT JOIN dim_hospital USING (hospital_key)
GROUP BY CUBE (month_start, hospital_region) HAVING count(*) > 0
