-- uses: stg_inventory
SELECT hospital_id, category, count(*) AS total_skus, count(*) FILTER (stock_status = 'STOCKOUT') AS stockout_count,
    100 * (total_skus - stockout_count) / total_skus AS inventory_fill_rate_pct,
    CASE WHEN 20 * stockout_count <= total_skus THEN 'GREEN' WHEN 10 * stockout_count <= total_skus THEN 'AMBER'
        ELSE 'RED' END AS band
FROM stg_inventory GROUP BY 1, 2
