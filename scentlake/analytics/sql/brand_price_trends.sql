-- uses: daily_price_changes
SELECT brand, country, count(*) AS n_products, exp(30 * median(slope)) AS factor_30d,
    CASE WHEN factor_30d > 1.02 THEN 'raising' WHEN factor_30d < 0.98 THEN 'cutting' ELSE 'steady' END AS trend
FROM (
    SELECT brand, country, regr_slope(ln(price_eur), scrape_date - DATE '2026-01-30') AS slope
    FROM daily_price_changes
    WHERE scrape_date BETWEEN DATE '2026-01-30' AND DATE '2026-03-01'
    GROUP BY name, brand, country
    HAVING count(*) >= 10
)
GROUP BY brand, country
