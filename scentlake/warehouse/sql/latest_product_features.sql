-- What one load puts into the feature store, without run date and product id.
-- uses: engineer_features, merge_snapshots, known_products
WITH keyed AS (
    SELECT lower(trim(name, {WS})) AS name_key, lower(trim(brand, {WS})) AS brand_key, scrape_date, f.*
    FROM merge_snapshots m
    JOIN engineer_features f
        ON f.listing_row_id = m.listing_row_id AND f.community_row_id IS NOT DISTINCT FROM m.community_row_id
    WHERE name IS NOT NULL AND brand IS NOT NULL
)
SELECT name_key, brand_key,
    EXISTS (
        FROM known_products WHERE lower(trim(name, {WS})) = name_key AND lower(trim(brand, {WS})) = brand_key
    ) AS resolved,
    * EXCLUDE (name_key, brand_key, scrape_date, community_row_id, brand_origin)
FROM keyed
QUALIFY row_number() OVER (
    PARTITION BY name_key, brand_key ORDER BY scrape_date DESC, listing_row_id DESC, community_row_id DESC
) = 1
