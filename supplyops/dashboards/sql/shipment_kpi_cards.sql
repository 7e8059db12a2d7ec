-- uses: stg_shipments
SELECT count(*) AS total_shipments, count(actual_delivery_date) AS delivered_count,
    count(*) FILTER (NOT is_sla_met) AS delayed_count, 100 * avg(is_sla_met::INT) AS shipment_sla_pct,
    avg(actual_transit_days) AS avg_delivery_days
FROM stg_shipments
