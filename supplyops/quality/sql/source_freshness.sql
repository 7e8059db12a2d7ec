WITH landings AS (
    SELECT 'inventory' AS entity, landed_at, count(*) AS n FROM inventory_raw GROUP BY ALL
    UNION ALL SELECT 'shipments', landed_at, count(*) FROM shipments_raw GROUP BY ALL
    UNION ALL SELECT 'procurement', landed_at, count(*) FROM procurement_raw GROUP BY ALL
), checks AS (
    SELECT unnest(['inventory', 'shipments', 'procurement']) AS entity, checked_at
    FROM generate_series(TIMESTAMP '2023-11-01 03:00:00', TIMESTAMP '2024-07-01 03:00:00', INTERVAL 1 DAY)
        AS nights (checked_at)
)
SELECT c.entity, checked_at::DATE AS check_date, max(landed_at) AS last_landed_at,
    (epoch_us(checked_at) - epoch_us(last_landed_at)) / 3600000000 AS age_hours,
    coalesce(sum(n) FILTER (landed_at > checked_at - INTERVAL 24 HOUR), 0)::BIGINT AS new_rows,
    CASE WHEN age_hours IS NULL THEN 'MISSING' WHEN age_hours > 49 THEN 'ERROR' WHEN age_hours > 25 THEN 'WARN'
        ELSE 'PASS' END AS status
FROM checks c LEFT JOIN landings l ON l.entity = c.entity AND landed_at <= checked_at
GROUP BY c.entity, checked_at
