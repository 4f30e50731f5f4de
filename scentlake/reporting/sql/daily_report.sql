-- uses: feature_rows, price_box_stats, arbitrage_pairs, product_value_profile
-- uses: sentiment_share, family_composition, price_history
SELECT DATE '2026-03-01' AS report_date, count(DISTINCT (name, brand)) AS n_products,
    count(price_eur) AS n_priced, count(rating) AS n_rated,
    concat_ws(',',
        (SELECT 'price_box_stats' FROM price_box_stats LIMIT 1),
        (SELECT 'arbitrage_pairs' FROM arbitrage_pairs LIMIT 1),
        (SELECT 'product_value_profile' FROM product_value_profile LIMIT 1),
        (SELECT 'sentiment_share' FROM sentiment_share LIMIT 1),
        (SELECT 'family_composition' FROM family_composition LIMIT 1),
        (SELECT 'price_history' FROM price_history HAVING count(DISTINCT scrape_date) > 1)
    ) AS sections,
    (SELECT 1.1 * max(greatest(price_eur_usa, price_eur_uae)) FROM arbitrage_pairs) AS axis_max
FROM feature_rows
HAVING count(*) > 0
