-- uses: clean_listings
WITH accepted AS (
    SELECT c.*, saved_at FROM clean_listings c JOIN (SELECT row_id, saved_at FROM raw_listings) USING (row_id)
    WHERE name IS NOT NULL AND brand IS NOT NULL AND price_eur > 0
    QUALIFY scrape_date = max(scrape_date) OVER (PARTITION BY name, brand, country ORDER BY saved_at, row_id)
)
SELECT row_id, name, brand, country, scrape_date, price_eur,
    min(price_eur) OVER earlier AS previous_low_eur, count(*) OVER earlier AS n_earlier
FROM accepted
WINDOW earlier AS (PARTITION BY name, brand, country ORDER BY saved_at, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY 10 * round(100 * price_eur) <= 9 * round(100 * previous_low_eur)
