-- uses: staged_shipments_per_load
SELECT * EXCLUDE (load_no) FROM staged_shipments_per_load WHERE load_no = 3
