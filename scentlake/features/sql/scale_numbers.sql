-- uses: merge_snapshots
WITH long AS (
    SELECT listing_row_id, community_row_id, unnest(['rating', 'price', 'votes']) AS measure,
        unnest([rating, price_per_ml, votes::DOUBLE]) AS x
    FROM merge_snapshots
), scaled AS (
    SELECT *, CASE WHEN low = high THEN 0 ELSE (coalesce(x, mean) - low) / (high - low) END AS y
    FROM long JOIN (SELECT measure, min(x) AS low, max(x) AS high, favg(x) AS mean FROM long GROUP BY measure) USING (measure)
)
SELECT listing_row_id, community_row_id,
    max(y) FILTER (measure = 'rating') AS rating_scaled,
    max(y) FILTER (measure = 'price') AS price_per_ml_scaled,
    max(y) FILTER (measure = 'votes') AS votes_scaled,
    CASE WHEN price_per_ml_scaled > 0 THEN rating_scaled / (price_per_ml_scaled + 0.000001) END AS value_score_scaled
FROM scaled
GROUP BY listing_row_id, community_row_id
