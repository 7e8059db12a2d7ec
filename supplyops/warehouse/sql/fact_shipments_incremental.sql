-- uses: shipment_facts_per_load
WITH after_first AS (FROM shipment_facts_per_load WHERE load_no = 1),
second_load AS (
    FROM shipment_facts_per_load
    WHERE load_no = 2 AND ship_date > coalesce((SELECT max(ship_date) FROM after_first), DATE '2006-01-01')
), after_second AS (FROM after_first ANTI JOIN second_load USING (shipment_id) UNION ALL FROM second_load),
third_load AS (
    FROM shipment_facts_per_load
    WHERE load_no = 3 AND ship_date > coalesce((SELECT max(ship_date) FROM after_second), DATE '2006-01-01')
)
FROM after_second ANTI JOIN third_load USING (shipment_id) UNION ALL FROM third_load
