-- The community facts by product name.
-- uses: clean_community, known_products
SELECT name, brand, scrape_date, rating, votes,
    nullif(regexp_replace(COLUMNS('^(family|main_accords|perfumers|.*_notes)$'), '(?i)^nan$', ''), ''),
    COLUMNS('^(votes|season|wear)_')
FROM clean_community SEMI JOIN known_products USING (name, brand)
QUALIFY row_number() OVER (PARTITION BY name, brand, scrape_date ORDER BY row_id DESC) = 1
