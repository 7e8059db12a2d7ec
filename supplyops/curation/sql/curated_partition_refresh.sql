-- uses: derived_inventory, curate_inventory
WITH affected AS (
    SELECT DISTINCT record_date AS day FROM derived_inventory
    WHERE accepted AND inventory_id IN (
        SELECT inventory_id FROM derived_inventory WHERE accepted AND landed_at >= TIMESTAMP '2024-06-24 03:00:00')
)
SELECT record_date, nullif(category, '') AS category, count(*) AS row_count,
    sum(quantity_on_hand)::BIGINT AS total_units_on_hand,
    if(EXISTS (FROM affected WHERE day IS NOT DISTINCT FROM record_date), '2024-06-30', '2024-06-23') AS etl_run_date
FROM curate_inventory GROUP BY 1, 2
