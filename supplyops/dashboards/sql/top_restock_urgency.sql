-- uses: current_positions
WITH products AS (
    SELECT product_id, min(product_name) AS product_name, sum(restock_urgency_score)::BIGINT AS total_urgency,
        count(*) AS hospital_count, count(*) FILTER (is_critical_shortage) AS critical_shortage_count
    FROM current_positions GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY total_urgency DESC, product_id))::INT AS urgency_rank, *
FROM products QUALIFY urgency_rank <= 10
