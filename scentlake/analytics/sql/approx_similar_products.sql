-- uses: note_overlaps
SELECT name AS name_a, brand AS brand_a, other_name AS name_b, other_brand AS brand_b, n_shared, similarity
FROM note_overlaps
WHERE (name, brand) < (other_name, other_brand)
