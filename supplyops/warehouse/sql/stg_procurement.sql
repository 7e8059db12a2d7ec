-- uses: curate_procurement
SELECT * REPLACE (
    try_cast(unit_price::VARCHAR AS DECIMAL(10, 4)) AS unit_price,
    try_cast(total_order_value::VARCHAR AS DECIMAL(14, 2)) AS total_order_value,
    try_cast(budget_amount::VARCHAR AS DECIMAL(14, 2)) AS budget_amount,
    try_cast(cost_variance_pct::VARCHAR AS DECIMAL(6, 2)) AS cost_variance_pct)
FROM curate_procurement WHERE order_date IS NOT NULL AND quantity_ordered > 0
