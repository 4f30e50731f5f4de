WITH queries AS (
    SELECT entry_id, unnest(['USA', 'UAE']) AS country, trim(coalesce(search_text, brand || ' ' || name), {WS}) AS query
    FROM catalogue WHERE name IS NOT NULL AND brand IS NOT NULL
), labelled AS (
    SELECT *, CASE try_cast(regexp_extract(query, '(?i)(\d+){S}*ml', 1) AS DOUBLE)
        WHEN 30 THEN '1 oz' WHEN 50 THEN '1.7 oz' WHEN 60 THEN '2 oz' WHEN 100 THEN '3.4 oz'
        WHEN 125 THEN '4.2 oz' WHEN 150 THEN '5 oz' WHEN 200 THEN '6.7 oz' END AS ounces
    FROM queries
)
SELECT entry_id, country,
    replace(CASE WHEN country = 'UAE' THEN query
                 ELSE trim(regexp_replace(query, '(?i){S}*\d+(\.\d+)?{S}*(ml|oz|fl{S}*\.?{S}*oz|ounce)s?\b', '', 'g'), {WS})
            END, ' ', '+') AS search_term,
    replace(CASE WHEN country = 'UAE' OR ounces IS NULL THEN query
                 ELSE regexp_replace(query, '(?i)\d+{S}*ml', ounces, 'g')
            END, ' ', '+') AS ounce_term
FROM labelled
