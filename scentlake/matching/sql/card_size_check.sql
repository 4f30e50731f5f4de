-- uses: scored_pairs
SELECT card_id, entry_id, len(sizes)::INTEGER AS n_sizes, closest_ml, size_verdict
FROM scored_pairs WHERE target_id = entry_id
