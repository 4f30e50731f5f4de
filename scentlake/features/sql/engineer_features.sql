-- uses: unpruned_features, variance_filter, correlation_filter
WITH dropped AS (SELECT feature_b FROM correlation_filter WHERE b_dropped),
    kept_columns AS (SELECT column_name FROM variance_filter WHERE kept)
SELECT listing_row_id, community_row_id, brand_origin, sentiment_polarisation,
    CASE WHEN 'crowd_pleaser_index' NOT IN (FROM dropped) THEN crowd_pleaser_index END AS crowd_pleaser_index,
    season_dominant,
    CASE WHEN 'note_count' NOT IN (FROM dropped) THEN note_count END AS note_count,
    CASE WHEN 'years_on_market' NOT IN (FROM dropped) THEN years_on_market END AS years_on_market,
    CASE WHEN 'market_gap' NOT IN (FROM dropped) THEN market_gap END AS market_gap,
    gender_id, brand_origin_id,
    CASE WHEN family_column IN (FROM kept_columns) THEN family_column END AS family_column,
    CASE WHEN band_column IN (FROM kept_columns) THEN band_column END AS band_column,
    CASE WHEN 'rating_scaled' NOT IN (FROM dropped) THEN rating_scaled END AS rating_scaled,
    CASE WHEN 'price_per_ml_scaled' NOT IN (FROM dropped) THEN price_per_ml_scaled END AS price_per_ml_scaled,
    CASE WHEN 'votes_scaled' NOT IN (FROM dropped) THEN votes_scaled END AS votes_scaled,
    CASE WHEN 'value_score_scaled' NOT IN (FROM dropped) THEN value_score_scaled END AS value_score_scaled
FROM unpruned_features
