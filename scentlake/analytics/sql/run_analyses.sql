-- uses: positioning_by_origin, market_arbitrage, value_leaderboard, sentiment_summary
SELECT analysis, CASE WHEN n_rows > 0 THEN 'written' ELSE 'empty' END AS status, n_rows
FROM (
    SELECT 'positioning_by_origin' AS analysis, count(*) AS n_rows FROM positioning_by_origin
    UNION ALL SELECT 'market_arbitrage', count(*) FROM market_arbitrage
    UNION ALL SELECT 'value_leaderboard', count(*) FROM value_leaderboard
    UNION ALL SELECT 'sentiment_summary', count(*) FROM sentiment_summary
)
