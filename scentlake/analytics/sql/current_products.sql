-- uses: community_metrics, origin_of_brand, daily_price_changes
SELECT name, brand, brand_origin, min(scrape_date) OVER (PARTITION BY name, brand) AS first_date,
    gender, family, year, rating, votes, sentiment_polarisation, crowd_pleaser_index, notes, accords, price_per_ml
FROM community_metrics
JOIN origin_of_brand USING (brand)
LEFT JOIN (
    SELECT name, brand, median(price_per_ml) AS price_per_ml FROM daily_price_changes WHERE price_per_ml > 0 GROUP BY name, brand
) USING (name, brand)
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, brand ORDER BY scrape_date DESC, row_id DESC) = 1
