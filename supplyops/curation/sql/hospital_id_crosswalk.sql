WITH spellings AS (
    SELECT 'shipments' AS feed, country AS place, count(*) AS row_count FROM shipments_raw GROUP BY ALL
    UNION ALL SELECT 'procurement', coalesce(customer_state, 'UNK'), count(*) FROM procurement_raw GROUP BY ALL
), places AS (
    SELECT feed, place, 'HOSP-' || upper(regexp_replace(place, '[^A-Za-z]', '', 'g')[:4]) AS hospital_id, row_count
    FROM spellings
)
SELECT *, count(DISTINCT upper(trim(place, ' '))) OVER (PARTITION BY feed, hospital_id) AS places_for_id,
    EXISTS (FROM hospitals_raw h WHERE upper(trim(h.hospital_id, ' ')) = places.hospital_id) AS is_listed
FROM places
