-- uses: supplier_reliability, dim_supplier
SELECT (SELECT count(*) FROM dim_supplier WHERE is_current AND is_active) AS active_suppliers,
    count(*) AS scored_suppliers, favg(reliability_score) AS avg_reliability_score,
    count(*) FILTER (reliability_tier = 'WATCH_LIST') AS watch_list_count
FROM supplier_reliability
