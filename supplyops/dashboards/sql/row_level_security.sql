-- uses: fact_inventory, fact_shipments
WITH viewers AS (
    SELECT principal_name, CASE WHEN 'ExecutiveViewer' IN list(role_name) THEN 'ALL'
        WHEN 'HospitalOpsUser' IN list(role_name) THEN 'HOSPITAL' ELSE 'NONE' END AS access_level
    FROM report_viewers GROUP BY 1
), facts AS (
    SELECT hospital_key, inventory_id, is_critical_shortage FROM fact_inventory
    UNION ALL BY NAME SELECT hospital_key, shipment_id, is_sla_met FROM fact_shipments
)
SELECT principal_name, access_level, count(inventory_id) AS inventory_rows,
    count(*) FILTER (is_critical_shortage) AS critical_shortage_count, count(shipment_id) AS shipment_rows,
    count(*) FILTER (NOT is_sla_met) AS delayed_count
FROM viewers
LEFT JOIN facts ON access_level = 'ALL' OR (access_level = 'HOSPITAL' AND hospital_key = md5(upper(principal_name)))
GROUP BY 1, 2
