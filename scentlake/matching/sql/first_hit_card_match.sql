-- uses: entry_queries
WITH wanted AS (
    SELECT entry_id, lower(brand) AS maker, regexp_split_to_array(trim(lower(name), {WS}), '{S}')[1] AS line, variant,
        coalesce(try_cast(regexp_extract(query, '(\d+){S}*(ml|oz)', 1) AS BIGINT), 0) AS size
    FROM entry_queries WHERE brand IS NOT NULL AND trim(name, {WS}) <> ''
), tiers AS (
    SELECT entry_id, country, scrape_date, card_id, card_pos,
        CASE WHEN card_pos < 15 AND contains(lower(title), maker) AND contains(lower(title), line)
                  AND contains(lower(title), coalesce(variant, ''))
                  AND (size = 0 OR regexp_matches(lower(title), '\b' || size || '{S}*ml\b')
                       OR abs(try_cast(regexp_extract(lower(title), '(\d+(\.\d+)?){S}*oz', 1) AS DOUBLE) * 29.5735 - size) <= 5)
             THEN 1
             WHEN card_pos < 5 AND contains(lower(card_text), maker) AND contains(lower(card_text), line) THEN 2
        END AS tier
    FROM search_cards JOIN wanted USING (entry_id)
)
SELECT * FROM tiers
WHERE tier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry_id, country, scrape_date ORDER BY tier, card_pos, card_id) = 1
