-- uses: stg_inventory, dim_product
SELECT record_date, hospital_id, count(*) AS total_skus,
    count(*) FILTER (is_critical_shortage) AS critical_shortage_count,
    count(*) FILTER (is_critical) AS life_critical_skus,
    count(*) FILTER (is_critical AND is_critical_shortage) AS life_critical_shortage_count,
    count(*) FILTER (is_critical AND stock_status = 'STOCKOUT') AS life_critical_stockout_count,
    life_critical_shortage_count = 0 AS meets_target
FROM stg_inventory LEFT JOIN dim_product USING (product_id) GROUP BY 1, 2
