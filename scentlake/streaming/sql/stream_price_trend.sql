-- uses: clean_listings, origin_of_brand
SELECT scrape_date, country, brand_origin, count(*) AS n,
    avg(price_per_ml) AS mean_ppm, min(price_per_ml) AS min_ppm, max(price_per_ml) AS max_ppm
FROM clean_listings l JOIN origin_of_brand o ON o.brand IS NOT DISTINCT FROM l.brand
WHERE price_per_ml IS NOT NULL
    AND row_id IN (SELECT first_id FROM (SELECT * EXCLUDE (row_id), min(row_id) AS first_id FROM raw_listings GROUP BY ALL))
GROUP BY scrape_date, country, brand_origin
