-- uses: daily_price_changes
SELECT country, today.scrape_date, count(*) AS n_products, count(*) FILTER (today.price <> eve.price) AS n_repriced,
    100 * (geomean(today.price_eur / eve.price_eur) - 1) AS euro_change_pct,
    100 * (geomean(today.price / eve.price) - 1) AS store_change_pct,
    100 * (geomean((today.price_eur / today.price) / (eve.price_eur / eve.price)) - 1) AS rate_change_pct
FROM daily_price_changes today JOIN daily_price_changes eve USING (name, brand, country, currency)
WHERE today.scrape_date = eve.scrape_date + 1
GROUP BY country, today.scrape_date
