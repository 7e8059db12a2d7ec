-- uses: derived_inventory
SELECT DISTINCT ON (inventory_id) * EXCLUDE (landed_at, accepted, precedence)
FROM derived_inventory WHERE accepted ORDER BY precedence
