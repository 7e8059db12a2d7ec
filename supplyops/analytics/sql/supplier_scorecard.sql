-- uses: stg_inventory, stg_shipments, stg_procurement, dim_supplier
WITH facts AS (
    SELECT supplier_id, stock_status FROM stg_inventory
    UNION ALL BY NAME SELECT supplier_id, is_sla_met, shipment_cost FROM stg_shipments
    UNION ALL BY NAME SELECT supplier_id, purchase_order_id, total_order_value FROM stg_procurement
)
SELECT supplier_id, supplier_name, supplier_type, count(stock_status) AS total_skus,
    count(*) FILTER (stock_status = 'STOCKOUT') AS stockout_count, count(is_sla_met) AS delivered_count,
    100 * avg(is_sla_met::INT) AS shipment_sla_pct,
    coalesce(sum(shipment_cost), 0)::DECIMAL(22, 2) AS total_shipment_cost,
    count(purchase_order_id) AS total_orders, coalesce(sum(total_order_value), 0)::DECIMAL(24, 2) AS actual_spend
FROM facts LEFT JOIN (FROM dim_supplier WHERE is_current) USING (supplier_id)
WHERE supplier_id IS NOT NULL GROUP BY 1, 2, 3
