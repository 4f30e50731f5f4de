-- uses: clean_listings, clean_community
WITH listings AS (
    SELECT * FROM clean_listings
    WHERE row_id IN (SELECT row_id FROM raw_listings WHERE make_timestamp(epoch_us(saved_at))::DATE - scrape_date <= 3)
), community AS (
    SELECT * FROM clean_community
    WHERE row_id IN (SELECT row_id FROM raw_community WHERE make_timestamp(epoch_us(saved_at))::DATE - scrape_date <= 3)
)
SELECT l.row_id AS listing_row_id, c.row_id AS community_row_id, scrape_date, name, brand,
    country, price_eur, price_per_ml, rating, votes
FROM listings l LEFT JOIN community c USING (scrape_date, name, brand)
