-- uses: derived_inventory, derived_shipments, derived_procurement
WITH arrivals AS (
    SELECT 'inventory' AS entity, record_date AS day, landed_at FROM derived_inventory WHERE accepted
    UNION ALL SELECT 'shipments', ship_date, landed_at FROM derived_shipments WHERE accepted
    UNION ALL SELECT 'procurement', order_date, landed_at FROM derived_procurement WHERE accepted
), nights AS (
    SELECT entity,
        greatest(ceil((epoch_us(landed_at) - epoch_us(day + INTERVAL 27 HOUR)) / 86400000000), 0)::INT AS nights_late,
        count(*) AS row_count
    FROM arrivals WHERE day IS NOT NULL GROUP BY ALL
)
SELECT *,
    100 * sum(row_count) OVER (PARTITION BY entity ORDER BY nights_late) / sum(row_count) OVER (PARTITION BY entity)
        AS covered_pct
FROM nights
