-- uses: stg_inventory
SELECT d::DATE AS record_date, count(inventory_id) AS total_skus,
    count(*) FILTER (stock_status = 'STOCKOUT') AS stockout_count,
    100 * stockout_count / nullif(total_skus, 0) AS stockout_pct, 100 - stockout_pct AS inventory_fill_rate_pct,
    50 * stockout_count <= nullif(total_skus, 0) AS meets_stockout_target,
    10 * stockout_count > nullif(total_skus, 0) AS fill_rate_alert
FROM generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) AS days (d)
LEFT JOIN stg_inventory s ON s.record_date = d::DATE GROUP BY d
