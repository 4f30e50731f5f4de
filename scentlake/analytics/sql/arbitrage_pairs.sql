-- uses: first_market_prices, origin_of_brand
SELECT name, brand, brand_origin, price_eur_usa, price_eur_uae,
    round_even(abs(price_eur_usa - price_eur_uae) / nullif(least(price_eur_usa, price_eur_uae), 0) * 100 * 10, 0) / 10
        AS gap_pct,
    CASE WHEN price_eur_usa < price_eur_uae THEN 'USA' ELSE 'UAE' END AS cheaper_in
FROM first_market_prices JOIN origin_of_brand USING (brand)
