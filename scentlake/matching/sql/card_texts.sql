-- Each distinct card with its normalised texts and the sizes in its title and badges, unit prices aside.
SELECT *,
    trim(regexp_replace(regexp_replace(lower(coalesce(title, '')), '[''’]', '', 'g'), '[^a-z0-9]+', ' ', 'g')) AS title_norm,
    trim(regexp_replace(
        regexp_replace(lower(coalesce(nullif(card_text, ''), title, '')), '[''’]', '', 'g'), '[^a-z0-9]+', ' ', 'g'
    )) AS text_norm,
    [
        regexp_extract(size, '[\d.]+')::DOUBLE * CASE WHEN size LIKE '%ml' THEN 1 ELSE 29.5735 END
        FOR size IN flatten([
            regexp_extract_all(
                regexp_replace(lower(part), '([$£€]|aed|usd|eur|gbp){S}*(\d[\d.,]*)?{S}*/{S}*[\d.]+', '|', 'g'),
                '\d+(\.\d+)?{S}*(ml|(fl{S}*)?oz)'
            ) FOR part IN list_concat([title], badge_texts)
        ])
    ] AS sizes
FROM (SELECT DISTINCT * FROM search_cards)
