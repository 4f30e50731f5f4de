-- What is encoded and scaled of each row.
-- uses: feature_rows
SELECT listing_row_id, community_row_id, scrape_date, coalesce(gender, 'unknown') AS gender, brand_origin,
    'fam_' || replace(lower(coalesce(nullif(family, ''), 'unknown')), ' ', '_') AS family_column,
    'band_' || price_band AS band_column,
    rating, price_per_ml, votes::DOUBLE AS votes
FROM feature_rows
