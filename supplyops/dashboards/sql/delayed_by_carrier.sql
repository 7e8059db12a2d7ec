-- uses: delivered_shipments
SELECT carrier, (row_number() OVER (ORDER BY count(*) FILTER (NOT is_sla_met) DESC, carrier))::INT AS carrier_rank,
    count(*) AS delivered_count, count(*) FILTER (NOT is_sla_met) AS delayed_count,
    100 * delayed_count / delivered_count AS delayed_pct
FROM delivered_shipments GROUP BY 1
