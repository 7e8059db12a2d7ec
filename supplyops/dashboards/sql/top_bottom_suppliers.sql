-- uses: supplier_reliability
SELECT list_name,
    (row_number() OVER (PARTITION BY list_name
        ORDER BY direction * reliability_score, total_shipments DESC, supplier_id, supplier_name))::INT AS list_rank,
    supplier_id, supplier_name, total_shipments, reliability_score, reliability_tier
FROM (SELECT *, unnest(['TOP', 'BOTTOM']) AS list_name, unnest([-1, 1]) AS direction FROM supplier_reliability)
QUALIFY list_rank <= 10
