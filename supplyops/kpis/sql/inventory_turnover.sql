-- uses: stg_inventory, stg_shipments, products_by_name
WITH sold AS (
    SELECT date_trunc('month', ship_date)::DATE AS month_start, category,
        sum(quantity_shipped * cost_per_unit::DECIMAL(28, 4))::DOUBLE AS cost
    FROM stg_shipments LEFT JOIN products_by_name USING (product_name) GROUP BY 1, 2
), held AS (
    SELECT month_start, category, fsum(mean) AS worth FROM (
        SELECT date_trunc('month', record_date)::DATE AS month_start, category, avg(inventory_value) AS mean
        FROM stg_inventory GROUP BY 1, 2, hospital_id, product_id
    ) GROUP BY 1, 2
)
SELECT coalesce(s.month_start, h.month_start) AS month_start, coalesce(s.category, h.category) AS category,
    coalesce(cost, 0) AS cogs, worth AS avg_inventory_value, cogs / nullif(worth, 0) AS turnover_ratio
FROM sold s FULL JOIN held h ON s.month_start = h.month_start AND s.category IS NOT DISTINCT FROM h.category
