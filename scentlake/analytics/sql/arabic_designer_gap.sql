-- uses: current_products
WITH compared AS (
    SELECT lower(family) AS family, brand, brand_origin, price_per_ml, rating FROM current_products
    WHERE price_per_ml IS NOT NULL AND rating IS NOT NULL AND family <> ''
), arabic AS (
    SELECT family, brand, count(*) AS n_products, median(price_per_ml) AS brand_ppm, avg(rating) AS brand_rating
    FROM compared WHERE brand_origin = 'arabic' GROUP BY family, brand
), designer AS (
    SELECT family, median(price_per_ml) AS designer_ppm, avg(rating) AS designer_rating
    FROM compared WHERE brand_origin = 'designer' GROUP BY family
)
SELECT family, brand,
    row_number() OVER (PARTITION BY family ORDER BY round(abs(brand_ppm - designer_ppm), 6), brand)::INTEGER AS place,
    n_products, brand_ppm, designer_ppm, brand_ppm / designer_ppm AS price_ratio, brand_rating, designer_rating
FROM arabic JOIN designer USING (family)
