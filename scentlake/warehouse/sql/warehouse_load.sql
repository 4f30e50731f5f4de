-- uses: known_brands, known_products, community_facts, price_facts
SELECT 'brands' AS table_name, count(*) AS n_rows, 0::BIGINT AS n_unresolved FROM known_brands
UNION ALL
SELECT 'products', count(*), 0 FROM known_products
UNION ALL
SELECT 'community_facts', count(*), (SELECT count(*) FROM clean_community ANTI JOIN known_products USING (name, brand))
FROM community_facts
UNION ALL
SELECT 'price_facts', count(*), (SELECT count(*) FROM clean_listings ANTI JOIN known_products USING (name, brand))
FROM price_facts
