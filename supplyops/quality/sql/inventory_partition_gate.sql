-- uses: curate_inventory, derived_inventory
WITH days AS (
    SELECT d::DATE AS run_date,
        EXISTS (FROM derived_inventory WHERE accepted AND record_date = d::DATE AND landed_at <= d + INTERVAL 27 HOUR)
            AS passed_on_time
    FROM generate_series(DATE '2023-11-01', DATE '2024-06-30', INTERVAL 1 DAY) AS series (d)
)
SELECT run_date, count(inventory_id) AS row_count,
    count(DISTINCT coalesce(category, '')) FILTER (inventory_id IS NOT NULL) AS partition_count, passed_on_time,
    CASE WHEN row_count = 0 THEN 'MISSING' WHEN passed_on_time THEN 'PASS' ELSE 'BACKFILLED' END AS status
FROM days LEFT JOIN curate_inventory ON record_date = run_date GROUP BY run_date, passed_on_time
