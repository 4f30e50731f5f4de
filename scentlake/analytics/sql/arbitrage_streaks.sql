-- uses: paired_days
SELECT name, brand, min(scrape_date) AS first_date, max(scrape_date) AS last_date, cheaper_in,
    count(*)::INTEGER AS n_days, avg(abs_gap_pct) AS mean_gap_pct, max(scrape_date) = max(last_paired) AS ongoing
FROM (
    SELECT *, max(scrape_date) OVER (PARTITION BY name, brand) AS last_paired,
        row_number() OVER (PARTITION BY name, brand ORDER BY scrape_date)
        - row_number() OVER (PARTITION BY name, brand, abs_gap_pct >= 25, cheaper_in ORDER BY scrape_date) AS island
    FROM paired_days
)
WHERE abs_gap_pct >= 25
GROUP BY name, brand, cheaper_in, island
HAVING count(*) >= 5
