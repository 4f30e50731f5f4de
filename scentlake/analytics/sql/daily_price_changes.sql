-- uses: clean_listings
SELECT *, lag(scrape_date) OVER series AS previous_date,
    CASE WHEN currency = lag(currency) OVER series THEN price / lag(price) OVER series END AS price_ratio
FROM (
    SELECT name, brand, country, scrape_date, upper(trim(currency, {WS})) AS currency, price, price_eur, price_per_ml
    FROM clean_listings
    WHERE name IS NOT NULL AND brand IS NOT NULL AND price_eur > 0
    QUALIFY row_number() OVER (PARTITION BY name, brand, country, scrape_date ORDER BY row_id DESC) = 1
)
WINDOW series AS (PARTITION BY name, brand, country ORDER BY scrape_date)
