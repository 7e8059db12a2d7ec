-- uses: delivered_shipments, dim_supplier
SELECT month_start,
    if(supplier_key IS NULL, 'NO_VERSION', coalesce(upper(trim(reliability_tier, ' ')), 'UNRATED')) AS tier_at_shipping,
    count(*) AS total_shipments, count(DISTINCT s.supplier_id) AS supplier_count,
    count(*) FILTER (is_sla_met) AS on_time_count, 100 * on_time_count / total_shipments AS shipment_sla_pct,
    avg(delivery_delay_days) AS avg_delay_days
FROM delivered_shipments s
LEFT JOIN dim_supplier d ON d.supplier_id = s.supplier_id AND effective_start_dt <= ship_date::TIMESTAMP
    AND ship_date::TIMESTAMP < coalesce(effective_end_dt, TIMESTAMP 'infinity')
GROUP BY 1, 2
