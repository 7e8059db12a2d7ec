SELECT *, CASE
    WHEN order_id IS NULL THEN 'MISSING_ORDER_ID'
    WHEN product_name IS NULL THEN 'MISSING_PRODUCT'
    WHEN order_item_quantity <= 0 THEN 'INVALID_QUANTITY' END AS quarantine_reason
FROM procurement_raw
