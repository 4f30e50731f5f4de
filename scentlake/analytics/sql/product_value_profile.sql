-- uses: feature_rows
SELECT *, row_number() OVER (ORDER BY round_even(value_score * 1000000, 0) DESC, name, brand) <= 3 AS top_three
FROM (
    SELECT name, brand, brand_origin, avg(rating) AS rating, avg(price_per_ml) AS price_per_ml,
        avg(rating / price_per_ml) AS value_score
    FROM feature_rows
    WHERE rating IS NOT NULL AND price_per_ml > 0
    GROUP BY name, brand, brand_origin
)
