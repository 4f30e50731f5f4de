WITH tried AS (
    SELECT card_id, unnest([1, 2, 3, 4, 5]) AS rule, unnest([
        regexp_extract(card_text, 'Price, product page{S}*(\${S}?\d[\d,.]*)', 1),
        regexp_extract(price_text, '^\${S}?\d[\d,.]*'),
        CASE WHEN contains(card_text, 'More Buying Choices') AND NOT contains(card_text, 'Price, product page')
             THEN regexp_extract(card_text, '(\${S}?\d[\d,.]*){S}*\(\d+ new offers\)', 1) END,
        regexp_extract(card_text, 'AED{S}?\d[\d,.]*'),
        regexp_extract(card_text, '\${S}?\d[\d,.]*')
    ]) AS amount
    FROM search_cards
)
SELECT card_id, min(rule) FILTER (amount <> '') AS rule,
    regexp_replace(arg_min(amount, rule) FILTER (amount <> ''), '{S}', '') AS price_raw,
    CASE WHEN price_raw IS NULL THEN 'unavailable' ELSE 'in_stock' END AS availability
FROM tried
GROUP BY card_id
