-- uses: derived_features, encode_categories, scale_numbers
SELECT d.*, e.* EXCLUDE (listing_row_id, community_row_id), s.* EXCLUDE (listing_row_id, community_row_id)
FROM derived_features d
JOIN encode_categories e ON e.listing_row_id = d.listing_row_id AND e.community_row_id IS NOT DISTINCT FROM d.community_row_id
JOIN scale_numbers s ON s.listing_row_id = d.listing_row_id AND s.community_row_id IS NOT DISTINCT FROM d.community_row_id
