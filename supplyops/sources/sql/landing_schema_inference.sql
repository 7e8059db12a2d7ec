-- uses: landed_fields, landed_values
WITH positions AS (
    SELECT DISTINCT entity, file_name, name AS column_name, list_position(names, name) AS place
    FROM landed_fields, unnest(names) AS listed (name) WHERE is_header AND name <> ''
)
SELECT entity, column_name, count(DISTINCT file_name) AS file_count, count(DISTINCT place) AS position_count,
    count(f[place]) AS value_count,
    CASE value_count WHEN 0 THEN 'string' WHEN count(try_cast(i[place] AS INT)) THEN 'int'
        WHEN count(i[place]) THEN 'bigint' WHEN count(d[place]) THEN 'double' ELSE 'string' END AS inferred_type,
    position_count > 1 OR file_count < any_value(files) AS has_drift
FROM positions
JOIN (SELECT entity, count(DISTINCT file_name) AS files FROM landing_lines GROUP BY ALL) USING (entity)
LEFT JOIN landed_values USING (entity, file_name)
GROUP BY entity, column_name
