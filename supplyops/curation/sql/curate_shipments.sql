-- uses: derived_shipments
SELECT DISTINCT ON (shipment_id) * EXCLUDE (landed_at, accepted, precedence)
FROM derived_shipments WHERE accepted ORDER BY precedence
