-- Each day on which a product had a price in both main markets, with the gap.
-- uses: daily_price_changes
SELECT name, brand, scrape_date, usa.price_eur AS price_eur_usa, uae.price_eur AS price_eur_uae,
    round_even(
        round_even(abs(usa.price_eur - uae.price_eur) * 100, 0) / 100 / least(usa.price_eur, uae.price_eur) * 100 * 10, 0
    ) / 10 AS abs_gap_pct,
    CASE WHEN usa.price_eur < uae.price_eur THEN 'USA' ELSE 'UAE' END AS cheaper_in
FROM daily_price_changes usa JOIN daily_price_changes uae USING (name, brand, scrape_date)
WHERE usa.country = 'USA' AND uae.country = 'UAE'
