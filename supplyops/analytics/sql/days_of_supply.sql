-- uses: stg_inventory
WITH counts AS (
    SELECT DISTINCT ON (hospital_id, product_id, record_date) *
    FROM stg_inventory WHERE record_date <= DATE '2024-06-30' ORDER BY inventory_id DESC
), steps AS (
    SELECT c.*, c.record_date - p.record_date AS days, p.quantity_on_hand - c.quantity_on_hand AS used,
        used >= 0 AND c.quantity_on_hand > 0
            AND (c.last_restocked_dt > p.record_date AND c.last_restocked_dt <= c.record_date) IS NOT TRUE AS usable
    FROM counts c
    ASOF LEFT JOIN counts p
        ON p.hospital_id = c.hospital_id AND p.product_id = c.product_id AND c.record_date > p.record_date
), series AS (
    SELECT hospital_id, product_id, max(record_date) AS record_date,
        arg_max(quantity_on_hand, record_date) AS quantity_on_hand,
        coalesce(sum(days) FILTER (usable), 0)::BIGINT AS observed_days,
        coalesce(sum(used) FILTER (usable), 0)::BIGINT AS units_used
    FROM steps GROUP BY 1, 2
)
SELECT *, units_used / nullif(observed_days, 0) AS daily_use,
    if(quantity_on_hand = 0, 0, quantity_on_hand * observed_days / nullif(units_used, 0)) AS days_of_supply,
    CASE WHEN days_of_supply <= DATE '2030-12-31' - record_date THEN record_date + floor(days_of_supply)::INT END
        AS run_out_date
FROM series
