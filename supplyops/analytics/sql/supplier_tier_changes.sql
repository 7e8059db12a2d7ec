-- uses: dim_supplier
WITH ratings AS (
    SELECT supplier_id, effective_start_dt AS since, coalesce(upper(trim(reliability_tier, ' ')), 'UNRATED') AS tier,
        list_position(['PLATINUM', 'GOLD', 'SILVER', 'WATCH_LIST'], tier) AS place
    FROM dim_supplier
    QUALIFY tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY supplier_id ORDER BY effective_start_dt)
)
SELECT date_trunc('month', n.since)::DATE AS month_start, o.tier AS from_tier, n.tier AS to_tier,
    count(*) AS change_count, avg(n.since::DATE - o.since::DATE) AS avg_days_held,
    CASE WHEN n.place < o.place THEN 'UP' WHEN n.place > o.place THEN 'DOWN' ELSE 'UNRANKED' END AS direction
FROM ratings n ASOF JOIN ratings o ON o.supplier_id = n.supplier_id AND n.since > o.since
GROUP BY ALL
