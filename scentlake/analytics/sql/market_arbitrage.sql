-- uses: first_market_prices
SELECT *,
    round_even(abs(price_eur_usa - price_eur_uae) * 100, 0) / 100 AS abs_gap_eur,
    round_even(abs_gap_eur / nullif(least(price_eur_usa, price_eur_uae), 0) * 100 * 10, 0) / 10 AS abs_gap_pct,
    CASE WHEN price_eur_usa < price_eur_uae THEN 'USA' ELSE 'UAE' END AS cheaper_in
FROM first_market_prices
WHERE abs_gap_pct >= 25
