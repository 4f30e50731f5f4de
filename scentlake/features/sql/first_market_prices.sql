-- uses: clean_listings
WITH earliest AS (
    SELECT * FROM clean_listings
    WHERE price_eur IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, brand, country ORDER BY scrape_date, row_id) = 1
)
SELECT name, brand, usa.price_eur AS price_eur_usa, uae.price_eur AS price_eur_uae
FROM earliest usa JOIN earliest uae USING (name, brand)
WHERE usa.country = 'USA' AND uae.country = 'UAE'
