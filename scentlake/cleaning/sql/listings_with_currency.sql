-- Raw listings with the currency filled in from the market, and its code.
SELECT *, upper(trim(filled_currency, {WS})) AS currency_code
FROM (
    SELECT *,
        CASE WHEN currency IS NULL OR trim(currency, {WS}) = '' OR lower(currency) = 'nan'
             THEN CASE country WHEN 'USA' THEN 'USD' WHEN 'UAE' THEN 'AED' END
             ELSE currency END AS filled_currency
    FROM raw_listings
)
