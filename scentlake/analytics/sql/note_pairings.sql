-- uses: current_products
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY note) / total AS share
    FROM (SELECT name, brand, count(*) OVER () AS total, unnest(notes) AS note FROM current_products WHERE len(notes) > 0)
), sets AS (
    SELECT brand, total, [a.note, b.note] AS notes, a.share * b.share AS chance
    FROM uses a JOIN uses b USING (name, brand, total) WHERE a.note < b.note
    UNION ALL
    SELECT brand, total, [a.note, b.note, c.note], a.share * b.share * c.share
    FROM uses a JOIN uses b USING (name, brand, total) JOIN uses c USING (name, brand, total)
    WHERE a.note < b.note AND b.note < c.note AND least(a.share, b.share, c.share) * total > 2
)
SELECT array_to_string(notes, ', ') AS pairing, len(notes)::INTEGER AS n_notes, count(*) AS n_products,
    count(DISTINCT brand) AS n_brands, count(*) / total / min(chance) AS lift
FROM sets
GROUP BY notes, total
HAVING count(*) >= 3 AND count(*) >= total / 1000
