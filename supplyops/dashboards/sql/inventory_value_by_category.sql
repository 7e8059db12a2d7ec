-- uses: current_positions
WITH categories AS (
    SELECT category, count(*) AS position_count,
        coalesce(sum(inventory_value), 0)::DECIMAL(24, 2) AS total_inventory_value
    FROM current_positions GROUP BY 1
)
SELECT *, 100 * total_inventory_value / nullif(sum(total_inventory_value) OVER (), 0) AS share_pct FROM categories
