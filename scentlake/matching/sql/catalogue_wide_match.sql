-- uses: scored_pairs
SELECT card_id, target_id AS matched_entry_id, score, count(*) OVER (PARTITION BY card_id) AS n_candidates,
    target_id = entry_id AS own_search
FROM scored_pairs
WHERE named AND score >= 2
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY score DESC, length(name_norm) DESC, target_id) = 1
