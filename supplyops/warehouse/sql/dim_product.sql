-- uses: curate_inventory, curate_shipments
WITH counted AS (
    SELECT product_id, min(product_name) AS product_name, min(category) AS category FROM curate_inventory GROUP BY 1
), shipped AS (
    SELECT product_name, min(product_group_raw) AS product_group, min(sub_classification) AS subcategory,
        min(unit_of_measure_per_pack)::VARCHAR AS unit_of_measure, bool_or(is_critical) AS any_critical,
        min(dosage_form) AS dosage_form, min(manufacturing_site) AS manufacturer
    FROM curate_shipments WHERE product_name IS NOT NULL GROUP BY 1
), products AS (
    FROM counted
    UNION ALL
    SELECT 'prd-' || md5(product_name), product_name, product_group FROM shipped ANTI JOIN counted USING (product_name)
)
SELECT md5(product_id) AS product_key, product_id, product_name, category, subcategory, unit_of_measure,
    coalesce(any_critical, false) AS is_critical, dosage_form, manufacturer
FROM products LEFT JOIN shipped USING (product_name)
