-- uses: feature_rows
SELECT listing_row_id, community_row_id, brand_origin, price_band, sentiment_polarisation, crowd_pleaser_index,
    season_dominant, note_count, years_on_market, market_gap
FROM feature_rows
