-- uses: feature_rows
SELECT brand_origin, count(DISTINCT name) AS n_products,
    avg(price_per_ml) AS mean_price_per_ml, median(price_per_ml) AS median_price_per_ml,
    avg(rating) AS mean_rating, median(rating) AS median_rating
FROM feature_rows
WHERE price_per_ml IS NOT NULL AND rating IS NOT NULL
GROUP BY brand_origin
