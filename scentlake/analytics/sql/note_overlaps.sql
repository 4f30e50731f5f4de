-- Every ordered pair of products that share most of their notes, found by brute force.
-- uses: current_products
WITH uses AS (
    SELECT name, brand, price_per_ml, len(notes) AS n_notes, unnest(notes) AS note FROM current_products WHERE len(notes) >= 4
)
SELECT a.name, a.brand, b.name AS other_name, b.brand AS other_brand, b.price_per_ml / a.price_per_ml AS price_ratio,
    count(*)::INTEGER AS n_shared, count(*) / (max(a.n_notes + b.n_notes) - count(*)) AS similarity
FROM uses a JOIN uses b USING (note)
GROUP BY ALL
HAVING similarity >= 0.6
