-- uses: card_texts
WITH terms AS (
    SELECT DISTINCT kind, trim(regexp_replace(regexp_replace(lower(term), '[''’]', '', 'g'), '[^a-z0-9]+', ' ', 'g')) AS words
    FROM match_terms
)
SELECT card_id, text_norm, (count(*) FILTER (kind = 'line'))::INTEGER AS n_lines,
    CASE WHEN title IS NULL THEN 'no_title'
         WHEN count(*) FILTER (kind = 'reject') > 0 THEN 'not_product'
         WHEN n_lines >= 3 THEN 'bundle'
         WHEN regexp_matches(text_norm, '\b(sample|vial|mini|decant)\b') THEN 'sample'
         ELSE 'ok' END AS verdict
FROM card_texts LEFT JOIN terms ON words <> '' AND contains(' ' || text_norm || ' ', ' ' || words || ' ')
GROUP BY card_id, text_norm, title
