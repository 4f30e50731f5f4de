WITH seen AS (
    SELECT 'listings' AS source, country, scrape_date, name, brand FROM raw_listings
    UNION
    SELECT 'community', 'all', scrape_date, name, brand FROM raw_community
), expected AS (
    SELECT source, country, scrape_date, unnest((SELECT list(entry_id) FROM catalogue)) AS entry_id
    FROM (SELECT DISTINCT source, country, scrape_date FROM seen)
)
SELECT source, country, scrape_date, entry_id, name, brand
FROM expected
JOIN catalogue USING (entry_id)
ANTI JOIN seen USING (source, country, scrape_date, name, brand)
