-- uses: supplier_name_ids
WITH spellings AS (
    SELECT 'shipments' AS feed, vendor AS source_name, count(*) AS row_count FROM shipments_raw GROUP BY ALL
    UNION ALL SELECT 'procurement', coalesce(department_name, 'UNKNOWN'), count(*) FROM procurement_raw GROUP BY ALL
)
SELECT feed, source_name, supplier_id, upper(trim(source_name, ' ')) AS supplier_name, row_count,
    count(DISTINCT supplier_id) OVER (PARTITION BY supplier_name) AS ids_for_name,
    count(DISTINCT supplier_name) OVER (PARTITION BY supplier_id) AS names_for_id
FROM spellings JOIN supplier_name_ids ON name = source_name
