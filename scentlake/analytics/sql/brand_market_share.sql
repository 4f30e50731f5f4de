-- uses: clean_listings, origin_of_brand
WITH levels AS (
    SELECT name, brand, country, date_trunc('week', scrape_date)::DATE AS week_start, store_reviews::HUGEINT AS level
    FROM clean_listings WHERE store_reviews IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, brand, country, week_start ORDER BY scrape_date DESC, row_id DESC) = 1
), gains AS (
    SELECT country, now.week_start, brand, brand_origin, count(*) AS n_products,
        try_cast(sum(now.level - earlier.level) AS BIGINT) AS new_reviews
    FROM levels now JOIN levels earlier USING (name, brand, country) JOIN origin_of_brand USING (brand)
    WHERE now.week_start = earlier.week_start + 7 AND now.level - earlier.level BETWEEN 0 AND earlier.level
    GROUP BY ALL
)
SELECT *, 100 * new_reviews::DOUBLE / nullif(sum(new_reviews) OVER week, 0) AS share_pct,
    100 * sum(new_reviews) OVER (PARTITION BY country, week_start, brand_origin) / nullif(sum(new_reviews) OVER week, 0) AS origin_share_pct
FROM gains
WINDOW week AS (PARTITION BY country, week_start)
