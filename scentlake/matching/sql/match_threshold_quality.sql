-- uses: card_match_scores
WITH labelled AS (
    SELECT score, count(*) FILTER (is_match) > count(*) FILTER (NOT is_match) AS label
    FROM card_match_scores JOIN card_labels USING (card_id)
    GROUP BY card_id, score
    HAVING count(*) FILTER (is_match) <> count(*) FILTER (NOT is_match)
)
SELECT min_score, min_score >= 2 AS accepted, count(*) AS n_cards, count(*) FILTER (label) / n_cards AS match_precision,
    count(*) FILTER (label) / nullif((SELECT count(*) FROM labelled WHERE label), 0) AS match_recall
FROM (SELECT DISTINCT score AS min_score FROM labelled WHERE score <> -999) JOIN labelled ON score >= min_score
GROUP BY min_score
