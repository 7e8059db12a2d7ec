-- uses: delivered_shipments
WITH months AS (
    SELECT priority, month_start, count(*) AS n, count(*) FILTER (delivery_delay_days > 0) AS late,
        avg(actual_transit_days) AS days
    FROM delivered_shipments GROUP BY 1, 2
)
SELECT m.priority, m.month_start, m.n AS delivered_count, m.late AS delayed_count, m.late - p.late AS delayed_change,
    100 * (m.n - m.late) / m.n AS shipment_sla_pct, m.days AS avg_delivery_days,
    CASE m.priority WHEN 'CRITICAL' THEN 2 WHEN 'STANDARD' THEN 5 END AS target_days,
    m.days <= target_days AS meets_target
FROM months m LEFT JOIN months p ON p.priority = m.priority AND p.month_start + INTERVAL 1 MONTH = m.month_start
