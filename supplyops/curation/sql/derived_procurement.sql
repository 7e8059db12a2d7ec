-- Every raw line with the curated columns. Among the accepted lines of an order, the lowest precedence wins.
-- uses: procurement_verdicts, date_spellings, supplier_name_ids
WITH lines AS (
    SELECT *, r AS raw,
        order_item_total::VARCHAR::DECIMAL(24, 8) AS total,
        round(total * 1.05, 2) AS budget,
        ((total - budget) * 100000000)::HUGEINT AS excess,
        nullif(budget * 100000000, 0)::HUGEINT AS base
    FROM procurement_verdicts r
)
SELECT 'PO-' || order_id AS purchase_order_id,
    'HOSP-' || upper(regexp_replace(coalesce(customer_state, 'UNK'), '[^A-Za-z]', '', 'g')[:4]) AS hospital_id,
    ids.supplier_id,
    coalesce(ordered.timed, ordered.iso) AS order_date,
    coalesce(shipped.timed, shipped.iso) AS ship_date,
    upper(trim(product_name, ' ')) AS product_name,
    upper(trim(coalesce(category_name, 'GENERAL'), ' ')) AS category,
    order_item_quantity AS quantity_ordered,
    product_price AS unit_price,
    order_item_total AS total_order_value,
    budget::VARCHAR::DOUBLE AS budget_amount,
    sign(excess) * sign(base) * ((20000 * abs(excess) + abs(base)) // (2 * abs(base))) / 100 AS cost_variance_pct,
    days_for_shipment_scheduled AS lead_time_days,
    CASE WHEN upper(trim(order_status, ' ')) IN ('COMPLETE', 'CLOSED') THEN 'RECEIVED'
        WHEN upper(trim(order_status, ' ')) IN ('PENDING', 'PROCESSING') THEN 'APPROVED'
        WHEN upper(trim(order_status, ' ')) IN ('CANCELED', 'SUSPECTED_FRAUD') THEN 'CANCELLED'
        ELSE 'DRAFT' END AS po_status,
    CASE shipping_mode WHEN 'Same Day' THEN 'EXECUTIVE' WHEN 'First Class' THEN 'DIRECTOR'
        WHEN 'Second Class' THEN 'MANAGER' ELSE 'STANDARD' END AS approval_level,
    coalesce(late_delivery_risk = 0, false) AS is_sla_met,
    '2024-06-30' AS etl_run_date,
    landed_at,
    quarantine_reason IS NULL AS accepted,
    row_number() OVER (ORDER BY order_date DESC NULLS LAST, landed_at DESC, raw) AS precedence
FROM lines
LEFT JOIN supplier_name_ids ids ON ids.name = coalesce(department_name, 'UNKNOWN')
LEFT JOIN date_spellings ordered ON ordered.text = order_date_dateorders
LEFT JOIN date_spellings shipped ON shipped.text = shipping_date_dateorders
