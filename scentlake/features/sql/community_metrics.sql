-- Cleaned community rows with their sentiment indices and their lists of notes and accords.
-- uses: clean_community
SELECT *,
    (votes_love::DOUBLE - votes_hate) / total AS sentiment_polarisation,
    (votes_love::DOUBLE + votes_like) / total AS crowd_pleaser_index,
    list_sort(list_distinct([
        nullif(lower(trim(item, {WS})), '') FOR item IN string_split(concat_ws(',', top_notes, middle_notes, base_notes), ',')
    ])) AS notes,
    list_sort(list_distinct([nullif(lower(trim(item, {WS})), '') FOR item IN string_split(main_accords, ',')])) AS accords
FROM (
    SELECT *, nullif(votes_love::DOUBLE + votes_like + votes_ok + votes_dislike + votes_hate, 0) AS total
    FROM clean_community
)
