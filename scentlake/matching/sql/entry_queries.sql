-- Catalogue entries with their lower-cased store query and the variant it asks for.
SELECT *, lower(coalesce(search_text, brand || ' ' || name)) AS query,
    CASE WHEN contains(query, 'eau de toilette') OR contains(query, 'edt') THEN 'edt'
         WHEN contains(query, 'eau de parfum') OR contains(query, 'edp') THEN 'edp'
         WHEN contains(query, 'parfum') THEN 'parfum'
         WHEN contains(query, 'elixir') THEN 'elixir' END AS variant
FROM catalogue
