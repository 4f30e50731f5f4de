-- Each card scored against its own entry and against every entry that its title names.
-- uses: card_texts, card_screening, match_targets
WITH pairs AS (
    SELECT c.*, s.verdict, t.* RENAME (entry_id AS target_id),
        contains(' ' || title_norm || ' ', ' ' || brand_norm || ' ')
            AND contains(' ' || title_norm || ' ', ' ' || name_norm || ' ') AS named
    FROM card_texts c
    JOIN card_screening s USING (card_id)
    JOIN match_targets t ON t.entry_id = c.entry_id OR contains(title_norm, name_norm)
), compared AS (
    SELECT *, len(list_intersect(tokens, string_split(title_norm, ' ')))::INTEGER AS overlap,
        CASE WHEN target_ml IS NOT NULL THEN list_min([[abs(size - target_ml), size] FOR size IN sizes])[2] END AS closest_ml,
        CASE WHEN len(allowed_ml) = 0 THEN NULL
             WHEN len(sizes) = 0 THEN 'unknown'
             WHEN list_min(flatten([[abs(size - a) / a FOR a IN allowed_ml] FOR size IN sizes])) <= 0.12 THEN 'match'
             ELSE 'conflict' END AS size_verdict
    FROM pairs
)
SELECT *,
    CASE WHEN verdict <> 'ok' OR NOT contains(text_norm, brand_norm) OR overlap < 0.45 * len(tokens) THEN -999
    ELSE 1 + overlap
        + CASE WHEN contains(text_norm, name_norm) THEN 8 ELSE 0 END
        + CASE WHEN contains(text_norm, variant) THEN 1 ELSE 0 END
        + CASE WHEN regexp_matches(text_norm, '\b(5ml|5 ml|10ml|10 ml)\b') THEN -8 ELSE 0 END
        + CASE size_verdict WHEN 'match' THEN 6 WHEN 'conflict' THEN -6 WHEN 'unknown' THEN -2 ELSE 0 END
        + CASE WHEN closest_ml IS NULL THEN 0
               WHEN abs(closest_ml - target_ml) / target_ml < 0.05 THEN 4
               WHEN abs(closest_ml - target_ml) / target_ml < 0.12 THEN 2
               ELSE -3 END
    END AS score
FROM compared
