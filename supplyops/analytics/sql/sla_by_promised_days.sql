-- uses: delivered_shipments
SELECT month_start, priority, sla_threshold_days, count(*) AS delivered_count,
    count(*) FILTER (planned_transit_days > sla_threshold_days) AS scheduled_beyond_promise,
    count(*) FILTER (is_sla_met AND actual_transit_days > sla_threshold_days) AS on_time_beyond_promise,
    100 * count(*) FILTER (actual_transit_days <= sla_threshold_days) / count(*) AS within_promise_pct,
    100 * count(*) FILTER (is_sla_met) / count(*) AS shipment_sla_pct
FROM delivered_shipments GROUP BY ALL
