-- uses: encode_categories
SELECT column_name, n_ones, p * (1 - p) AS variance, p * (1 - p) > 0.01 OR max(p * (1 - p)) OVER () <= 0.01 AS kept
FROM (
    SELECT column_name, count(*) AS n_ones, count(*) / (SELECT count(*) FROM encode_categories) AS p
    FROM (SELECT unnest([family_column, band_column]) AS column_name FROM encode_categories)
    GROUP BY column_name
)
