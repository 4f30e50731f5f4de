-- The price facts by product name.
-- uses: clean_listings, known_products
SELECT name, brand, scrape_date, country, currency, price, price_eur, price_per_ml, store_rating, store_reviews, availability
FROM (
    SELECT * EXCLUDE (country, currency, availability),
        nullif(regexp_replace(trim(COLUMNS('^(country|currency|availability)$'), {WS}), '(?i)^nan$', ''), '')
    FROM clean_listings SEMI JOIN known_products USING (name, brand)
)
WHERE country IS NOT NULL AND currency IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, brand, scrape_date, country ORDER BY row_id DESC) = 1
