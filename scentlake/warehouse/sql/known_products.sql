-- The product table without its ids.
-- uses: clean_community, known_brands
SELECT name, brand,
    CASE WHEN gender NOT IN ('', 'nan') THEN gender END AS gender,
    year,
    CASE WHEN lower(trim(page_url, {WS})) NOT IN ('', 'nan') THEN trim(page_url, {WS}) END AS page_url
FROM clean_community SEMI JOIN known_brands USING (brand)
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, brand ORDER BY scrape_date, row_id) = 1
