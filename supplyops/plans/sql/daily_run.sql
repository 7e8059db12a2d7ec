-- uses: curate_inventory, curate_shipments, curate_procurement, kpi_aggregation_run, warehouse_build
-- uses: staging_model_tests, mart_model_tests
WITH tasks (task_no, task_name, measure, fails) AS (
    SELECT 1, 'validate_sources', 4 - count(*), count(*) < 4 FROM (
        (SELECT 1 FROM inventory_raw LIMIT 1) UNION ALL (SELECT 1 FROM shipments_raw LIMIT 1)
        UNION ALL (SELECT 1 FROM procurement_raw LIMIT 1) UNION ALL (SELECT 1 FROM suppliers_raw LIMIT 1))
    UNION ALL SELECT 2, 'curate_inventory', count(*), false FROM curate_inventory
    UNION ALL SELECT 3, 'curate_shipments', count(*), false FROM curate_shipments
    UNION ALL SELECT 4, 'curate_procurement', count(*), false FROM curate_procurement
    UNION ALL SELECT 5, 'kpi_aggregation_run', sum(row_count)::BIGINT, false FROM kpi_aggregation_run
    UNION ALL
    SELECT 6, 'check_freshness', count(*), count(*) = 0 FROM curate_inventory WHERE record_date = DATE '2024-06-30'
    UNION ALL SELECT 7, 'warehouse_build', sum(row_count)::BIGINT, false FROM warehouse_build
    UNION ALL
    SELECT 8, 'model_tests', count(*), count(*) > 0
    FROM (FROM staging_model_tests UNION ALL FROM mart_model_tests) WHERE status = 'FAIL'
), reached AS (SELECT *, task_no > min(task_no) FILTER (fails) OVER () AS skipped FROM tasks)
SELECT task_no, task_name, CASE WHEN skipped THEN 'SKIPPED' WHEN fails THEN 'FAILED' ELSE 'SUCCESS' END AS status,
    if(skipped, NULL, measure) AS measure
FROM reached
