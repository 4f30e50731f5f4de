-- uses: unpruned_features
WITH long AS MATERIALIZED (
    SELECT row_no, unnest(range(9)) AS place,
        unnest([
            'sentiment_polarisation', 'crowd_pleaser_index', 'note_count', 'years_on_market', 'market_gap',
            'rating_scaled', 'price_per_ml_scaled', 'votes_scaled', 'value_score_scaled'
        ]) AS feature,
        unnest([
            sentiment_polarisation, crowd_pleaser_index, note_count, years_on_market, market_gap,
            rating_scaled, price_per_ml_scaled, votes_scaled, value_score_scaled
        ]) AS x
    FROM (SELECT row_number() OVER () AS row_no, * FROM unpruned_features UNION ALL BY NAME SELECT 0 AS row_no)
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_rows,
        CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
             THEN corr(a.x, b.x) END AS r
    FROM long a JOIN long b ON a.row_no = b.row_no AND a.place < b.place
    GROUP BY a.feature, b.feature
)
SELECT *, coalesce(max(abs(r)) OVER (PARTITION BY feature_b) > 0.95, false) AS b_dropped FROM pairs
