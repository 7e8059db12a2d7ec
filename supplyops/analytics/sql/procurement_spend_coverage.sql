-- uses: procurement_verdicts, curate_procurement
WITH lines AS (
    SELECT DISTINCT 'PO-' || order_id AS purchase_order_id, upper(trim(product_name, ' ')), order_item_quantity,
        order_item_total::VARCHAR::DECIMAL(28, 10) AS total
    FROM procurement_verdicts WHERE quarantine_reason IS NULL
), orders AS (SELECT purchase_order_id, count(*) AS n, sum(total) AS total FROM lines GROUP BY 1)
SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS total_orders,
    count(*) FILTER (n > 1) AS multi_line_orders, sum(n)::BIGINT AS total_lines,
    sum(total_order_value::VARCHAR::DECIMAL(28, 10))::DOUBLE AS reported_spend, sum(total)::DOUBLE AS all_lines_spend,
    100 * reported_spend / nullif(all_lines_spend, 0) AS coverage_pct
FROM curate_procurement JOIN orders USING (purchase_order_id) GROUP BY 1
