-- Merged rows beside their derived features.
-- uses: merge_snapshots, origin_of_brand, community_metrics, first_market_prices
SELECT m.*, o.brand_origin,
    CASE WHEN price_per_ml IS NULL OR price_per_ml < 0 OR price_per_ml >= 999 THEN 'unknown'
         WHEN price_per_ml < 0.3 THEN 'budget'
         WHEN price_per_ml < 0.6 THEN 'affordable'
         WHEN price_per_ml < 1 THEN 'mid_range'
         WHEN price_per_ml < 2 THEN 'premium'
         WHEN price_per_ml < 5 THEN 'luxury'
         ELSE 'ultra_luxury' END AS price_band,
    c.sentiment_polarisation, c.crowd_pleaser_index,
    CASE WHEN list_sum(seasons) = 0 THEN 'unknown'
         ELSE ['spring', 'summer', 'fall', 'winter'][list_position(seasons, list_max(seasons))] END AS season_dominant,
    coalesce(len(c.notes), 0)::INTEGER AS note_count,
    2026 - m.year AS years_on_market,
    CASE WHEN price_eur_uae > 0 THEN (price_eur_usa - price_eur_uae) / price_eur_uae END AS market_gap
FROM (
    SELECT *, [coalesce(n, 0) FOR n IN [season_spring, season_summer, season_fall, season_winter]] AS seasons
    FROM merge_snapshots
) m
JOIN origin_of_brand o ON o.brand IS NOT DISTINCT FROM m.brand
LEFT JOIN community_metrics c ON c.row_id = m.community_row_id
LEFT JOIN first_market_prices p ON p.name = m.name AND p.brand = m.brand
