-- uses: stg_inventory, dim_product
SELECT hospital_id, month_start, count(*) FILTER (is_critical) AS life_critical_skus,
    count(*) FILTER (is_critical AND stock_status = 'STOCKOUT') AS life_critical_stockout_count,
    100 * life_critical_stockout_count / nullif(life_critical_skus, 0) AS life_critical_stockout_pct,
    CASE WHEN life_critical_skus = 0 THEN 'NO_DATA' WHEN life_critical_stockout_count = 0 THEN 'MET' ELSE 'MISSED' END
        AS status
FROM (SELECT *, date_trunc('month', record_date)::DATE AS month_start FROM stg_inventory)
LEFT JOIN dim_product USING (product_id)
GROUP BY CUBE (hospital_id, month_start) HAVING count(*) > 0
