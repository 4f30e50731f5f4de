-- uses: entry_queries
WITH prepared AS (
    SELECT *,
        trim(regexp_replace(regexp_replace(lower(brand), '[''’]', '', 'g'), '[^a-z0-9]+', ' ', 'g')) AS brand_norm,
        trim(regexp_replace(regexp_replace(lower(name), '[''’]', '', 'g'), '[^a-z0-9]+', ' ', 'g')) AS name_norm,
        [
            size FOR size IN [
                size_ml, bottle_ml,
                try_cast(regexp_extract(lower(size_text), '(\d+){S}*ml', 1) AS DOUBLE),
                try_cast(regexp_extract(query, '(\d+){S}*ml', 1) AS DOUBLE)
            ] IF size > 0
        ][1] AS target_ml
    FROM entry_queries
)
SELECT entry_id, brand_norm, name_norm,
    list_sort(list_distinct([
        word FOR word IN regexp_extract_all(name_norm, '[a-z]{2,}') IF word NOT IN (
            'the', 'by', 'for', 'of', 'and', 'eau', 'de', 'parfum', 'toilette', 'cologne', 'edp', 'edt',
            'men', 'women', 'mens', 'womens', 'spray', 'perfume', 'ml', 'oz', 'fl'
        )
    ])) AS tokens,
    variant, target_ml,
    list_sort(list_distinct([size FOR size IN list_concat([target_ml], size_alternatives) IF size > 0])) AS allowed_ml
FROM prepared
WHERE brand_norm <> '' AND name_norm <> ''
