-- uses: curate_inventory, curate_shipments, curate_procurement
WITH declared (entity, names, widths) AS (VALUES
    ('inventory', ['inventory_id', 'product_id', 'hospital_id', 'supplier_id', 'product_name', 'category'],
        [100, 50, 50, 50, 500, 100]),
    ('shipments', ['shipment_id', 'hospital_id', 'supplier_id', 'supplier_name', 'product_name', 'carrier',
        'planned_transit_days', 'actual_transit_days', 'delivery_delay_days'], [50, 50, 50, 200, 500, 100]),
    ('procurement', ['purchase_order_id', 'hospital_id', 'supplier_id', 'product_name', 'category', 'lead_time_days'],
        [50, 50, 50, 500, 100])
), cells (entity, texts) AS (
    SELECT 'inventory', [inventory_id, product_id, hospital_id, supplier_id, product_name, category]
    FROM curate_inventory
    UNION ALL
    SELECT 'shipments', [shipment_id, hospital_id, supplier_id, supplier_name, product_name, carrier,
        planned_transit_days::VARCHAR, actual_transit_days::VARCHAR, delivery_delay_days::VARCHAR]
    FROM curate_shipments
    UNION ALL
    SELECT 'procurement', [purchase_order_id, hospital_id, supplier_id, product_name, category, lead_time_days::VARCHAR]
    FROM curate_procurement
), sized AS (
    SELECT entity, name, width, if(width IS NULL, try_cast(texts[place] AS BIGINT), strlen(texts[place])) AS size
    FROM (SELECT entity, unnest(names) AS name, unnest(widths) AS width, generate_subscripts(names, 1) AS place
        FROM declared)
    LEFT JOIN cells USING (entity)
), decimals (entity, names, digits, places) AS (VALUES
    ('inventory', ['unit_cost', 'inventory_value'], [10, 14], [4, 2]),
    ('shipments', ['shipment_cost', 'cost_per_unit', 'freight_cost'], [12, 10, 12], [2, 4, 2]),
    ('procurement', ['unit_price', 'total_order_value', 'budget_amount', 'cost_variance_pct'], [10, 14, 14, 6],
        [4, 2, 2, 2])
), amounts (entity, amounts) AS (
    SELECT 'inventory', [unit_cost, inventory_value] FROM curate_inventory
    UNION ALL SELECT 'shipments', [shipment_cost, cost_per_unit, freight_cost] FROM curate_shipments
    UNION ALL SELECT 'procurement', [unit_price, total_order_value, budget_amount, cost_variance_pct]
    FROM curate_procurement
), weighed AS (
    SELECT entity, names[i] AS name, digits[i] AS p, places[i] AS s, abs(amounts[i]) AS size
    FROM (SELECT *, generate_subscripts(names, 1) AS i FROM decimals) LEFT JOIN amounts USING (entity)
)
SELECT entity, name AS column_name, coalesce('varchar(' || width || ')', 'smallint') AS declared_type,
    count(size) AS value_count, count(*) FILTER (size NOT BETWEEN -32768 AND coalesce(width, 32767)) AS overflow_count,
    max(abs(size)) AS largest_size, if(overflow_count = 0, 'FITS', 'OVERFLOWS') AS status
FROM sized GROUP BY 1, 2, 3
UNION ALL
SELECT entity, name, 'decimal(' || p || ',' || s || ')', count(size),
    count(*) FILTER (round(size, s) >= 10 ^ (p - s)) AS n, floor(max(size))::BIGINT, if(n = 0, 'FITS', 'OVERFLOWS')
FROM weighed GROUP BY 1, 2, 3
