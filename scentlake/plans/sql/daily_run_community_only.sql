-- uses: community_metrics
SELECT 'sentiment_summary' AS analysis, CASE WHEN count(*) > 0 THEN 'written' ELSE 'empty' END AS status,
    count(*) AS n_rows, sum(n_names)::BIGINT AS n_products
FROM (
    SELECT count(DISTINCT name) AS n_names FROM community_metrics
    WHERE sentiment_polarisation IS NOT NULL
    GROUP BY sentiment_polarisation >= 0.5, sentiment_polarisation >= 0.2
)
UNION ALL
SELECT unnest(['positioning_by_origin', 'market_arbitrage', 'value_leaderboard']), 'skipped', 0, NULL
