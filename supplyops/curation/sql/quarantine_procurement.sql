-- uses: procurement_verdicts
SELECT * FROM procurement_verdicts WHERE quarantine_reason IS NOT NULL
