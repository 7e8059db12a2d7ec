-- uses: curate_inventory
SELECT * REPLACE (
    try_cast(unit_cost::VARCHAR AS DECIMAL(10, 4)) AS unit_cost,
    try_cast(inventory_value::VARCHAR AS DECIMAL(14, 2)) AS inventory_value)
FROM curate_inventory WHERE record_date IS NOT NULL
