-- uses: curate_shipments
WITH listed AS (
    SELECT DISTINCT ON (upper(trim(r.hospital_id, ' '))) * REPLACE (upper(trim(r.hospital_id, ' ')) AS hospital_id)
    FROM hospitals_raw r ORDER BY r
), unlisted AS (
    SELECT hospital_id, min(upper(trim(destination_country, ' '))) AS hospital_name, hospital_name AS country,
        true AS is_active
    FROM curate_shipments ANTI JOIN listed USING (hospital_id) WHERE hospital_id IS NOT NULL GROUP BY hospital_id
)
SELECT md5(hospital_id) AS hospital_key, * FROM (FROM listed UNION ALL BY NAME FROM unlisted)
