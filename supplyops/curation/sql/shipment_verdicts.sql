-- uses: date_spellings
SELECT r.*, CASE
    WHEN id IS NULL THEN 'MISSING_SHIPMENT_ID'
    WHEN vendor IS NULL THEN 'MISSING_VENDOR'
    WHEN coalesce(sent.iso, sent.slashed) IS NULL THEN 'INVALID_SHIP_DATE'
    WHEN coalesce(due.iso, due.slashed) IS NULL THEN 'INVALID_SCHED_DATE' END AS quarantine_reason
FROM shipments_raw r
LEFT JOIN date_spellings sent ON sent.text = po_sent_to_vendor_date
LEFT JOIN date_spellings due ON due.text = scheduled_delivery_date
