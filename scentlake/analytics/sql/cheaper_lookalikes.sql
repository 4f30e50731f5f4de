-- uses: note_overlaps
SELECT name, brand,
    row_number() OVER (PARTITION BY name, brand ORDER BY similarity DESC, other_name, other_brand)::INTEGER AS place,
    other_name, other_brand, similarity, price_ratio
FROM note_overlaps
WHERE price_ratio <= 0.5 + 1e-9 AND lower(trim(brand, {WS})) <> lower(trim(other_brand, {WS}))
QUALIFY place <= 3
