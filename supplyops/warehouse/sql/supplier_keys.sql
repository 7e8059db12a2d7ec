-- uses: dim_supplier
SELECT supplier_id, supplier_key FROM dim_supplier WHERE is_current
