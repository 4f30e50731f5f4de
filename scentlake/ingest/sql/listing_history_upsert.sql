SELECT * FROM raw_listings
QUALIFY saved_at = max(saved_at) OVER (PARTITION BY scrape_date, country, name, brand)
