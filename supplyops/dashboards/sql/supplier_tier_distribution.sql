-- uses: supplier_reliability
WITH tiers AS (
    SELECT reliability_tier, count(supplier_id) AS supplier_count,
        coalesce(sum(total_shipments), 0)::BIGINT AS total_shipments
    FROM (SELECT unnest(['PLATINUM', 'GOLD', 'SILVER', 'WATCH_LIST']) AS reliability_tier)
    LEFT JOIN supplier_reliability USING (reliability_tier) GROUP BY 1
)
SELECT *, 100 * supplier_count / nullif(sum(supplier_count) OVER (), 0) AS supplier_share_pct,
    100 * total_shipments / nullif(sum(total_shipments) OVER (), 0) AS shipment_share_pct
FROM tiers
