WITH marked AS (
    SELECT entry_id, name, brand, nullif(lower(trim(name, {WS})), '') AS name_key,
        nullif(lower(trim(brand, {WS})), '') AS brand_key, CASE WHEN trim(page_url, {WS}) <> '' THEN page_url END AS page
    FROM catalogue
), repeats AS (
    SELECT later.*, earlier.entry_id AS duplicate_of, 'same_name' AS reason
    FROM marked later JOIN marked earlier USING (name_key, brand_key)
    UNION ALL
    SELECT later.*, earlier.entry_id, 'same_page' FROM marked later JOIN marked earlier USING (page)
)
SELECT entry_id, name, brand, duplicate_of, reason FROM repeats WHERE duplicate_of < entry_id
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY duplicate_of, reason) = 1
