-- uses: delivered_shipments, dim_date
WITH roles AS (
    SELECT 'SHIP' AS date_role, ship_date AS full_date, is_sla_met, actual_transit_days FROM delivered_shipments
    UNION ALL SELECT 'DELIVERY', actual_delivery_date, is_sla_met, actual_transit_days FROM delivered_shipments
)
SELECT date_role, day_of_week, day_name, is_weekend, count(*) AS delivered_count,
    100 * count(*) FILTER (is_sla_met) / count(*) AS shipment_sla_pct, avg(actual_transit_days) AS avg_delivery_days
FROM roles LEFT JOIN dim_date USING (full_date) GROUP BY ALL
