-- uses: scored_pairs
SELECT card_id, entry_id, overlap, score FROM scored_pairs WHERE target_id = entry_id
