-- uses: stg_inventory
SELECT DISTINCT ON (hospital_id, product_id) * FROM stg_inventory
WHERE record_date <= DATE '2024-06-30' ORDER BY record_date DESC, inventory_id DESC
