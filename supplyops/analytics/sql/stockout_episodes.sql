-- uses: stg_inventory
WITH counts AS (
    SELECT DISTINCT ON (hospital_id, product_id, record_date) hospital_id, product_id, record_date, stock_status
    FROM stg_inventory ORDER BY inventory_id DESC
)
SELECT o.hospital_id, o.product_id, min(o.record_date) AS start_date, max(o.record_date) AS last_stockout_date,
    count(*) AS stockout_counts, back.record_date AS recovered_date, (recovered_date - start_date)::INT AS days_out
FROM (FROM counts WHERE stock_status = 'STOCKOUT') o
ASOF LEFT JOIN (FROM counts WHERE stock_status <> 'STOCKOUT') back
    ON back.hospital_id = o.hospital_id AND back.product_id = o.product_id AND back.record_date > o.record_date
GROUP BY o.hospital_id, o.product_id, back.record_date
