WITH extracts AS (
    SELECT DISTINCT ON (supplier_id, landed_at) * FROM suppliers_raw r WHERE supplier_id IS NOT NULL ORDER BY r
), changes AS (
    SELECT e.* FROM extracts e
    ASOF LEFT JOIN extracts p ON p.supplier_id = e.supplier_id AND p.landed_at < e.landed_at
    WHERE p.supplier_id IS NULL
        OR e.reliability_tier IS DISTINCT FROM p.reliability_tier
        OR e.reliability_score IS DISTINCT FROM p.reliability_score
        OR e.is_active IS DISTINCT FROM p.is_active
        OR e.contact_email IS DISTINCT FROM p.contact_email
)
SELECT * EXCLUDE (landed_at), landed_at AS valid_from,
    lead(landed_at) OVER (PARTITION BY supplier_id ORDER BY landed_at) AS valid_to
FROM changes
