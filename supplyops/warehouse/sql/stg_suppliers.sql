SELECT * REPLACE (
    upper(trim(supplier_id, ' ')) AS supplier_id, upper(trim(supplier_name, ' ')) AS supplier_name,
    upper(trim(country, ' ')) AS country, upper(trim(state, ' ')) AS state, upper(trim(city, ' ')) AS city,
    lower(trim(contact_email, ' ')) AS contact_email, upper(trim(payment_terms, ' ')) AS payment_terms,
    upper(trim(reliability_tier, ' ')) AS reliability_tier)
FROM suppliers_raw
WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL
    AND supplier_type IN ('DISTRIBUTOR', 'MANUFACTURER', 'GPO', 'WHOLESALER')
