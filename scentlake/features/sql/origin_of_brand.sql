-- The origin of every spelling of a brand, and of the null brand.
SELECT brand,
    CASE WHEN brand IS NULL THEN 'unknown'
         WHEN lower(trim(brand, {WS})) IN (SELECT brand_key FROM brand_origins WHERE origin = 'arabic') THEN 'arabic'
         WHEN lower(trim(brand, {WS})) IN (SELECT brand_key FROM brand_origins WHERE origin = 'niche') THEN 'niche'
         ELSE 'designer' END AS brand_origin
FROM (SELECT brand FROM raw_listings UNION SELECT brand FROM raw_community)
