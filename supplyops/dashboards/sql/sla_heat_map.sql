-- uses: delivered_shipments
SELECT month_start, count(*) AS delivered_count,
    100 * avg(is_sla_met::INT) FILTER (priority = 'CRITICAL') AS critical_sla_pct,
    100 * avg(is_sla_met::INT) FILTER (priority = 'HIGH') AS high_sla_pct,
    100 * avg(is_sla_met::INT) FILTER (priority = 'STANDARD') AS standard_sla_pct,
    100 * avg(is_sla_met::INT) FILTER (priority = 'LOW') AS low_sla_pct
FROM delivered_shipments GROUP BY 1
