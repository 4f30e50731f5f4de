-- uses: clean_community
SELECT name, brand, min(scrape_date) AS first_date, max(scrape_date) AS last_date,
    arg_max(votes, scrape_date) - arg_min(votes, scrape_date) AS votes_gained,
    votes_gained / (last_date - first_date) AS votes_per_day,
    arg_max(rating, scrape_date) - arg_min(rating, scrape_date) AS rating_change
FROM (
    FROM clean_community
    WHERE name IS NOT NULL AND brand IS NOT NULL AND rating IS NOT NULL AND votes IS NOT NULL
        AND scrape_date BETWEEN DATE '2026-01-30' AND DATE '2026-03-01'
    QUALIFY row_number() OVER (PARTITION BY name, brand, scrape_date ORDER BY row_id DESC) = 1
)
GROUP BY name, brand
HAVING count(*) > 1
