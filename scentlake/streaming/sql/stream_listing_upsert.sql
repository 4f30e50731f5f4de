-- uses: clean_listings, listing_history_upsert
SELECT row_id, saved_at, c.* EXCLUDE (row_id)
FROM clean_listings c JOIN listing_history_upsert USING (row_id)
