-- uses: inventory_facts_per_load
SELECT * EXCLUDE (load_no) FROM inventory_facts_per_load WHERE load_no = 3
