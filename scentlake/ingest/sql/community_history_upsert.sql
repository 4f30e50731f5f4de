SELECT * FROM raw_community
QUALIFY saved_at = max(saved_at) OVER (PARTITION BY scrape_date, name, brand)
