-- uses: listings_with_currency
SELECT used.scrape_date, used.currency, used.n_rows, used.rate_date,
    CASE WHEN used.rate_date IS NULL THEN 'fallback'
         WHEN used.rate_date = used.scrape_date THEN 'exact'
         ELSE 'earlier' END AS source,
    CASE WHEN used.rate_date IS NOT NULL THEN nullif(r.rate_to_eur, 0)
         ELSE CASE used.currency WHEN 'EUR' THEN 1 WHEN 'USD' THEN 0.853 WHEN 'GBP' THEN 1.16 WHEN 'AED' THEN 0.232 END
    END::DOUBLE AS rate_to_eur
FROM (
    SELECT scrape_date, currency_code AS currency, count(*) AS n_rows,
        (SELECT max(rate_date) FROM fx_rates WHERE rate_date <= scrape_date) AS rate_date
    FROM listings_with_currency
    WHERE currency_code IS NOT NULL
    GROUP BY scrape_date, currency_code
) used
LEFT JOIN fx_rates r ON r.rate_date = used.rate_date AND r.currency = used.currency
