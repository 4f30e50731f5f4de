-- The brand table without its ids, which SQL cannot predict.
-- uses: clean_community
SELECT brand, category FROM clean_community
WHERE brand IS NOT NULL AND trim(category, {WS}) <> ''
QUALIFY row_number() OVER (PARTITION BY brand ORDER BY scrape_date, row_id) = 1
