-- uses: derived_procurement
SELECT DISTINCT ON (purchase_order_id) * EXCLUDE (landed_at, accepted, precedence)
FROM derived_procurement WHERE accepted ORDER BY precedence
