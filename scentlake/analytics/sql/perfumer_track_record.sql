-- uses: community_metrics
WITH latest AS (
    FROM community_metrics WHERE name IS NOT NULL AND brand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, brand ORDER BY scrape_date DESC, row_id DESC) = 1
), credits AS (
    SELECT DISTINCT name, brand, rating, sentiment_polarisation, lower(trim(item, {WS})) AS perfumer
    FROM latest, unnest(string_split(perfumers, ',')) items(item)
)
SELECT perfumer, count(*) AS n_products, count(DISTINCT brand) AS n_brands, avg(rating) AS mean_rating,
    avg((sentiment_polarisation >= 0.5)::INTEGER) AS pleaser_share
FROM credits WHERE perfumer <> '' GROUP BY perfumer
