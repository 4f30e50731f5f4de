-- uses: feature_rows
SELECT brand_origin,
    row_number() OVER (PARTITION BY brand_origin ORDER BY round_even(value_score * 1000, 0) DESC, name, brand)::INTEGER AS place,
    name, brand, rating, price_per_ml, value_score
FROM (
    SELECT brand_origin, name, brand, avg(rating) AS rating, avg(price_per_ml) AS price_per_ml,
        avg(round_even(rating / price_per_ml * 1000, 0) / 1000) AS value_score
    FROM feature_rows
    WHERE rating IS NOT NULL AND price_per_ml > 0
    GROUP BY brand_origin, name, brand
)
QUALIFY place <= 10
