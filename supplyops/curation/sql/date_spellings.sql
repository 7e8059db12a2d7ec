-- Every date text of the three feeds, with the day it names under each format.
WITH texts AS (
    SELECT unnest([record_date, last_restocked_date]) AS text FROM inventory_raw
    UNION SELECT unnest([po_sent_to_vendor_date, scheduled_delivery_date, delivered_to_client_date]) FROM shipments_raw
    UNION SELECT unnest([order_date_dateorders, shipping_date_dateorders]) FROM procurement_raw
)
SELECT text,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')::DATE END AS iso,
    CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN try_strptime(text, '%m/%d/%Y')::DATE END AS padded,
    CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')::DATE END AS slashed,
    CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(text, '%m/%d/%Y %H:%M')::DATE END AS timed,
    CASE WHEN regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d\d')
        THEN try_strptime(text[:-3] || '20' || text[-2:], '%d-%b-%Y')::DATE END AS named
FROM texts
