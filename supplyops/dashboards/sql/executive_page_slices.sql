-- Every setting is paired with the rows that it selects, and the visuals are computed from those pairs.
-- uses: executive_kpi_cards, stg_inventory, stg_shipments, curate_shipments, dim_hospital
WITH settings AS MATERIALIZED (
    SELECT row_number() OVER () AS s, all_months, all_regions, month_start, hospital_region FROM executive_kpi_cards
), regions AS (SELECT hospital_id, hospital_region AS region FROM dim_hospital WHERE is_active
), counts AS (
    SELECT *, date_trunc('month', record_date)::DATE AS m FROM stg_inventory LEFT JOIN regions USING (hospital_id)
    JOIN settings ON all_regions OR region IS NOT DISTINCT FROM hospital_region
), deliveries AS (
    SELECT *, date_trunc('month', ship_date)::DATE AS m FROM curate_shipments LEFT JOIN regions USING (hospital_id)
    JOIN settings ON all_regions OR region IS NOT DISTINCT FROM hospital_region WHERE actual_delivery_date IS NOT NULL
), points AS (
    SELECT s, (coalesce(month_start, DATE '2024-06-01') - to_months(back))::DATE AS m
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS back FROM settings)
), positions AS (
    SELECT DISTINCT ON (s, hospital_id, product_id) * FROM counts
    WHERE (all_months OR m = month_start) AND record_date <= DATE '2024-06-30'
    ORDER BY record_date DESC, inventory_id DESC
), scores AS (
    SELECT s, count(*) AS n, (20000 * count(*) FILTER (is_sla_met) + n) // (2 * n) AS rate,
        (7 * rate * n + 300 * greatest(0, 100 * n - 10 * sum(delivery_delay_days)) + 5 * n) // (10 * n) AS score,
        CASE WHEN score >= 9000 THEN 'PLATINUM' WHEN score >= 7500 THEN 'GOLD' WHEN score >= 6000 THEN 'SILVER'
            ELSE 'WATCH_LIST' END AS tier
    FROM deliveries WHERE all_months OR m = month_start GROUP BY s, supplier_id, supplier_name
), visuals (s, visual, item, amount, pct) AS (
    SELECT s, 'FILL_TREND', m::VARCHAR, count(inventory_id)::DOUBLE, 100 * avg((stock_status <> 'STOCKOUT')::INT)
    FROM points LEFT JOIN counts USING (s, m) GROUP BY s, m
    UNION ALL
    SELECT s, 'SLA_TREND', m::VARCHAR, count(shipment_id), 100 * avg(is_sla_met::INT)
    FROM points LEFT JOIN (FROM deliveries WHERE carrier NOT IN ('N/A', 'TBD', 'UNKNOWN')) USING (s, m) GROUP BY s, m
    UNION ALL
    SELECT s, 'CATEGORY_VALUE', category, coalesce(sum(inventory_value), 0) AS worth,
        100 * worth / nullif(sum(worth) OVER (PARTITION BY s), 0)
    FROM positions GROUP BY s, category
    UNION ALL
    SELECT s, 'SUPPLIER_TIERS', tier, count(score) AS k, 100 * k / nullif(sum(k) OVER (PARTITION BY s), 0)
    FROM (SELECT s, unnest(['PLATINUM', 'GOLD', 'SILVER', 'WATCH_LIST']) AS tier FROM settings)
    LEFT JOIN scores USING (s, tier) GROUP BY s, tier
)
SELECT * EXCLUDE (s) FROM settings JOIN visuals USING (s)
