-- uses: daily_price_changes
SELECT name, brand, country, today.scrape_date, today.price_eur, median(earlier.price_eur) AS usual_eur,
    count(*)::INTEGER AS n_baseline, 100 * (1 - today.price_eur / usual_eur) AS discount_pct
FROM daily_price_changes today JOIN daily_price_changes earlier USING (name, brand, country)
WHERE today.scrape_date - earlier.scrape_date BETWEEN 1 AND 14
GROUP BY name, brand, country, today.scrape_date, today.price_eur
HAVING n_baseline >= 7 AND discount_pct >= 15 - 1e-9
