-- uses: category_values
WITH fitted AS (SELECT * FROM category_values WHERE scrape_date <= DATE '2026-01-31'),
genders AS (SELECT gender, (row_number() OVER (ORDER BY gender) - 1)::INTEGER AS gender_id FROM fitted GROUP BY gender),
origins AS (
    SELECT brand_origin, (row_number() OVER (ORDER BY brand_origin) - 1)::INTEGER AS brand_origin_id
    FROM fitted GROUP BY brand_origin
), later AS (
    SELECT *, [rating, price_per_ml, votes] AS x,
        (SELECT [min(rating), min(price_per_ml), min(votes)] FROM fitted) AS low,
        (SELECT [max(rating), max(price_per_ml), max(votes)] FROM fitted) AS high,
        (SELECT [favg(rating), favg(price_per_ml), favg(votes)] FROM fitted) AS mean
    FROM category_values WHERE scrape_date > DATE '2026-01-31'
), scaled AS (
    SELECT *, [
        CASE WHEN low[i] = high[i] THEN 0 ELSE (coalesce(x[i], mean[i]) - low[i]) / (high[i] - low[i]) END FOR i IN [1, 2, 3]
    ] AS y
    FROM later
)
SELECT listing_row_id, community_row_id, gender_id, brand_origin_id,
    CASE WHEN family_column IN (SELECT family_column FROM fitted) THEN family_column END AS family_column,
    CASE WHEN band_column IN (SELECT band_column FROM fitted) THEN band_column END AS band_column,
    y[1] AS rating_scaled, y[2] AS price_per_ml_scaled, y[3] AS votes_scaled,
    CASE WHEN y[2] > 0 THEN y[1] / (y[2] + 0.000001) END AS value_score_scaled
FROM scaled LEFT JOIN genders USING (gender) LEFT JOIN origins USING (brand_origin)
