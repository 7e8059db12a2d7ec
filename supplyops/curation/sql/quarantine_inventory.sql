-- uses: inventory_verdicts
SELECT * FROM inventory_verdicts WHERE quarantine_reason IS NOT NULL
