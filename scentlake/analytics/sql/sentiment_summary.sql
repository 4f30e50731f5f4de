-- uses: feature_rows
SELECT CASE WHEN sentiment_polarisation >= 0.5 THEN 'crowd_pleaser'
            WHEN sentiment_polarisation >= 0.2 THEN 'neutral'
            ELSE 'polarising' END AS bucket,
    count(DISTINCT name) AS n_products,
    avg(sentiment_polarisation) AS mean_polarisation,
    array_to_string(list_sort(list(DISTINCT name))[1:5], ', ') AS examples
FROM feature_rows
WHERE sentiment_polarisation IS NOT NULL
GROUP BY bucket
