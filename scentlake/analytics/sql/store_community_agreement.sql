-- uses: clean_listings, current_products
SELECT *, covar_pop(store_standing, community_standing) OVER market
    / nullif(stddev_pop(store_standing) OVER market * stddev_pop(community_standing) OVER market, 0) AS agreement
FROM (
    SELECT *,
        ((rank() OVER by_stars - 1) / count(*) OVER (PARTITION BY country) + cume_dist() OVER by_stars) / 2 AS store_standing,
        ((rank() OVER by_rating - 1) / count(*) OVER (PARTITION BY country) + cume_dist() OVER by_rating) / 2 AS community_standing
    FROM (
        SELECT name, brand, country, store_rating, store_reviews, rating
        FROM clean_listings JOIN current_products USING (name, brand)
        WHERE store_rating IS NOT NULL AND rating IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY name, brand, country ORDER BY scrape_date DESC, row_id DESC) = 1
    )
    WINDOW by_stars AS (PARTITION BY country ORDER BY store_rating), by_rating AS (PARTITION BY country ORDER BY rating)
)
WINDOW market AS (PARTITION BY country)
