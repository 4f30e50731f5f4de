-- uses: feature_rows
WITH priced AS (
    SELECT brand_origin, price_per_ml AS x FROM feature_rows WHERE price_per_ml IS NOT NULL AND brand_origin <> 'unknown'
), quartiles AS (
    SELECT brand_origin, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
    FROM priced GROUP BY brand_origin
)
SELECT brand_origin, count(*) AS n, avg(x) AS mean, q1, median, q3,
    least(min(x) FILTER (inside), q1) AS whisker_low, greatest(max(x) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM priced JOIN quartiles USING (brand_origin)
)
GROUP BY brand_origin, q1, median, q3
