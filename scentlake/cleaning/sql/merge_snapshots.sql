-- uses: clean_listings, clean_community
SELECT l.row_id AS listing_row_id, c.row_id AS community_row_id, l.scrape_date, l.name, l.brand,
    coalesce(l.category, c.category) AS category,
    l.* EXCLUDE (row_id, scrape_date, name, brand, category),
    c.* EXCLUDE (row_id, scrape_date, name, brand, category)
FROM clean_listings l
LEFT JOIN clean_community c ON c.name = l.name AND c.brand = l.brand AND c.scrape_date = l.scrape_date
