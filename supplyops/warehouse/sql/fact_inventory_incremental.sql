-- uses: inventory_facts_per_load
WITH after_first AS (FROM inventory_facts_per_load WHERE load_no = 1),
second_load AS (
    FROM inventory_facts_per_load
    WHERE load_no = 2 AND coalesce(record_date > (SELECT max(record_date) FROM after_first), true)
), after_second AS (FROM after_first ANTI JOIN second_load USING (inventory_id) UNION ALL FROM second_load),
third_load AS (
    FROM inventory_facts_per_load
    WHERE load_no = 3 AND coalesce(record_date > (SELECT max(record_date) FROM after_second), true)
)
FROM after_second ANTI JOIN third_load USING (inventory_id) UNION ALL FROM third_load
