-- uses: critical_shortage_alerts, current_positions, stg_shipments
SELECT hospital_id, product_id, stock_status, quantity_on_hand, inbound.*,
    (SELECT coalesce(sum(p.quantity_on_hand - 3 * p.reorder_level::BIGINT), 0)::BIGINT FROM current_positions p
        WHERE p.product_id = a.product_id AND p.stock_status = 'OVERSTOCK') AS overstock_units
FROM critical_shortage_alerts a,
LATERAL (
    SELECT count(*) AS inbound_shipments, coalesce(sum(quantity_shipped), 0)::BIGINT AS inbound_units,
        count(*) FILTER (expected_delivery_date < DATE '2024-06-30') AS overdue_shipments,
        min(expected_delivery_date) FILTER (expected_delivery_date >= DATE '2024-06-30') AS next_expected_date
    FROM stg_shipments s
    WHERE actual_delivery_date IS NULL AND s.hospital_id = a.hospital_id AND s.product_name = a.product_name
) inbound
