-- uses: stg_inventory, delivered_shipments
SELECT m::DATE AS month_start, stock.*, deliveries.*
FROM generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) AS months (m),
LATERAL (
    SELECT count(*) AS total_skus, 100 * avg((stock_status <> 'STOCKOUT')::INT) AS inventory_fill_rate_pct
    FROM stg_inventory WHERE date_trunc('month', record_date) = m
) stock,
LATERAL (
    SELECT count(*) AS delivered_count, 100 * avg(is_sla_met::INT) AS shipment_sla_pct
    FROM delivered_shipments d WHERE d.month_start = m
) deliveries
