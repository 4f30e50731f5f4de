-- uses: current_products
SELECT note, count(*) AS n_products, avg(sentiment_polarisation) AS mean_polarisation,
    count(*) FILTER (sentiment_polarisation < 0.2) / count(*) AS polarising_share,
    avg(rating) AS mean_rating, median(price_per_ml) AS median_price_per_ml
FROM (SELECT *, unnest(notes) AS note FROM current_products WHERE sentiment_polarisation IS NOT NULL)
GROUP BY note
