-- uses: daily_price_changes
SELECT name, brand, country, scrape_date, price_eur, usual_eur, price_eur / usual_eur AS price_ratio
FROM daily_price_changes
JOIN (
    SELECT name, brand, country, median(price_eur) AS usual_eur
    FROM daily_price_changes GROUP BY name, brand, country HAVING count(*) >= 5
) USING (name, brand, country)
WHERE greatest(price_eur / usual_eur, usual_eur / price_eur) >= 3 - 1e-9
