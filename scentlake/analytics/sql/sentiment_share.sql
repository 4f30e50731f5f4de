-- uses: feature_rows
SELECT CASE WHEN crowd_pleaser_index >= 0.7 THEN 'crowd_pleaser'
            WHEN crowd_pleaser_index <= 0.4 THEN 'polarising'
            ELSE 'neutral' END AS bucket,
    count(*) AS n_products, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM (
    SELECT * FROM feature_rows
    WHERE sentiment_polarisation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, brand ORDER BY scrape_date, listing_row_id, community_row_id) = 1
)
GROUP BY bucket
