-- uses: supplier_snapshot
SELECT md5(supplier_id || '-' || valid_from::VARCHAR) AS supplier_key, * EXCLUDE (valid_from, valid_to),
    valid_from AS effective_start_dt, valid_to AS effective_end_dt, valid_to IS NULL AS is_current
FROM supplier_snapshot
