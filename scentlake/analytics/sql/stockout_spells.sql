WITH states AS (
    SELECT name, brand, country, scrape_date, availability FROM raw_listings
    WHERE name IS NOT NULL AND brand IS NOT NULL AND availability IN ('in_stock', 'unavailable')
    QUALIFY row_number() OVER (PARTITION BY name, brand, country, scrape_date ORDER BY row_id DESC) = 1
)
SELECT name, brand, country, min(scrape_date) AS first_date, max(scrape_date) AS last_date,
    count(*)::INTEGER AS n_days_seen, back_date
FROM (
    SELECT *, min(scrape_date) FILTER (availability = 'in_stock')
        OVER (PARTITION BY name, brand, country ORDER BY scrape_date DESC) AS back_date
    FROM states
)
WHERE availability = 'unavailable'
GROUP BY name, brand, country, back_date
