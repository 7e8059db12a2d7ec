-- Every data line's fields as text (f), as whole numbers (i) and as decimal numbers (d).
-- uses: landed_fields
SELECT entity, file_name, names, f,
    [CASE WHEN regexp_full_match(x, '[+-]?\d+') THEN try_cast(x AS BIGINT) END FOR x IN f] AS i,
    [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(x AS DOUBLE) END
        FOR x IN f] AS d
FROM landed_fields WHERE NOT is_header
