-- uses: category_values
SELECT listing_row_id, community_row_id,
    (dense_rank() OVER (ORDER BY gender) - 1)::INTEGER AS gender_id,
    (dense_rank() OVER (ORDER BY brand_origin) - 1)::INTEGER AS brand_origin_id,
    family_column, band_column
FROM category_values
