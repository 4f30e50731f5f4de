-- uses: clean_listings, clean_community, listing_history_upsert, community_history_upsert
SELECT source, scrape_date, count(*) AS n_raw,
    count(*) FILTER (cleaned IS NULL) AS n_dropped,
    count(*) FILTER (kept IS NULL) AS n_replaced,
    count(*) FILTER (make_timestamp(epoch_us(saved_at))::DATE > scrape_date) AS n_late,
    count(*) FILTER (name IS NULL OR brand IS NULL) AS n_no_key,
    count(*) FILTER (unconverted) AS n_unconverted
FROM (
    SELECT 'listings' AS source, r.scrape_date, r.saved_at, r.name, r.brand, c.row_id AS cleaned, h.row_id AS kept,
        c.price IS NOT NULL AND c.price_eur IS NULL AS unconverted
    FROM raw_listings r
    LEFT JOIN clean_listings c ON c.row_id = r.row_id
    LEFT JOIN listing_history_upsert h ON h.row_id = r.row_id
    UNION ALL
    SELECT 'community', r.scrape_date, r.saved_at, r.name, r.brand, c.row_id, h.row_id, false
    FROM raw_community r
    LEFT JOIN clean_community c ON c.row_id = r.row_id
    LEFT JOIN community_history_upsert h ON h.row_id = r.row_id
)
GROUP BY source, scrape_date
