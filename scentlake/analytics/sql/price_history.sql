-- uses: price_facts
SELECT scrape_date, country, avg(price_per_ml) AS mean_ppm, count(*) AS n
FROM price_facts
WHERE price_per_ml IS NOT NULL AND scrape_date >= DATE '2026-03-01' - 30
GROUP BY scrape_date, country
