-- uses: supplier_reliability, dim_supplier
SELECT s.supplier_id, s.supplier_name, total_shipments, on_time_rate, avg_delay_days, s.reliability_score,
    d.supplier_id IS NOT NULL AS in_master, d.reliability_tier AS master_tier, contact_email, contract_end_dt, is_active
FROM supplier_reliability s LEFT JOIN dim_supplier d ON d.supplier_id = s.supplier_id AND is_current
WHERE s.reliability_tier = 'WATCH_LIST'
