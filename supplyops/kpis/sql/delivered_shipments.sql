-- uses: stg_shipments
SELECT *, date_trunc('month', ship_date)::DATE AS month_start FROM stg_shipments WHERE actual_delivery_date IS NOT NULL
