-- uses: scored_pairs
SELECT entry_id, country, scrape_date, card_id, card_pos, title, score,
    count(*) OVER (PARTITION BY entry_id, country, scrape_date) AS n_candidates
FROM scored_pairs
WHERE target_id = entry_id AND card_pos < 60 AND score >= 2
QUALIFY row_number() OVER (
    PARTITION BY entry_id, country, scrape_date ORDER BY score DESC, abs(closest_ml - target_ml) NULLS LAST, card_pos, card_id
) = 1
