-- uses: delivered_shipments
SELECT grouping(priority) = 1 AS all_priorities, grouping(carrier) = 1 AS all_carriers,
    grouping(hospital_id) = 1 AS all_hospitals, priority, carrier, hospital_id, count(*) AS total_shipments,
    count(*) FILTER (is_sla_met) AS on_time_count, 100 * on_time_count / total_shipments AS shipment_sla_pct,
    10 * on_time_count >= 9 * total_shipments AS meets_target
FROM delivered_shipments GROUP BY CUBE (priority, carrier, hospital_id) HAVING count(*) > 0
