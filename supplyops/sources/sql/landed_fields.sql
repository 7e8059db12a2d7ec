-- Every header and data line as a list of fields, with the normalised names of its file's header.
WITH split AS (
    SELECT entity, file_name, line_text, line_no = min(line_no) OVER (PARTITION BY entity, file_name) AS is_header,
        [nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS f
    FROM landing_lines
)
SELECT entity, file_name, line.is_header, line.f,
    [regexp_replace(regexp_replace(lower(name), '[ /]', '_', 'g'), '[()]', '', 'g') FOR name IN header.f] AS names
FROM split line JOIN (FROM split WHERE is_header) header USING (entity, file_name)
WHERE line.is_header OR trim(line.line_text, ' ') <> ''
