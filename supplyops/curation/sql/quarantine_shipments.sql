-- uses: shipment_verdicts
SELECT * FROM shipment_verdicts WHERE quarantine_reason IS NOT NULL
