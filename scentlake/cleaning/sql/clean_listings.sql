-- uses: listings_with_currency, fx_rate_lookup
WITH read AS (
    SELECT l.*, r.rate_to_eur,
        try_cast(regexp_extract(regexp_replace(price_raw, 'GBP|AED|USD|EUR|£|,', '', 'g'), '\d+\.?\d*') AS DOUBLE) AS price,
        try_cast(regexp_extract(lower(bottle_size_raw), '(\d+\.?\d*){S}*ml', 1) AS DOUBLE) AS ml,
        try_cast(regexp_extract(lower(bottle_size_raw), '(\d+\.?\d*){S}*fl\.?{S}*oz', 1) AS DOUBLE) AS oz,
        try_cast(regexp_extract(store_rating_raw, '(\d+\.?\d*){S}*out{S}*of{S}*5', 1) AS DOUBLE) AS store_rating,
        try_cast(regexp_extract(translate(trim(store_reviews_raw, {WS}), ',.', ''), '^[+-]?\d+$') AS BIGINT) AS store_reviews
    FROM listings_with_currency l
    LEFT JOIN fx_rate_lookup r ON r.scrape_date = l.scrape_date AND r.currency = l.currency_code
), converted AS (
    SELECT *, round_even(price * rate_to_eur * 100, 0) / 100 AS price_eur,
        CASE WHEN ml BETWEEN 5 AND 500 THEN ml
             WHEN ml IS NULL AND oz IS NOT NULL THEN round_even(oz * 29.5735 * 10, 0) / 10
             ELSE 100 END AS bottle_size_ml
    FROM read
)
SELECT row_id, scrape_date, name, brand, category, country, filled_currency AS currency, price, price_eur,
    bottle_size_ml, round_even(price_eur / nullif(bottle_size_ml, 0) * 10000, 0) / 10000 AS price_per_ml,
    store_rating, store_reviews, availability, listing_url
FROM converted
WHERE price IS NOT NULL OR store_rating IS NOT NULL
