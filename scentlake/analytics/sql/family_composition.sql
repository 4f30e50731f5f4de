-- uses: merge_snapshots
WITH ranked AS (
    SELECT family AS own_family, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, family) AS own_place
    FROM (
        SELECT family FROM merge_snapshots
        WHERE family <> ''
        QUALIFY row_number() OVER (PARTITION BY name, brand ORDER BY scrape_date, listing_row_id, community_row_id) = 1
    )
    GROUP BY family
)
SELECT least(own_place, 9)::INTEGER AS place, CASE WHEN own_place <= 8 THEN own_family ELSE 'Other' END AS family,
    sum(n)::BIGINT AS n_products, 100 * sum(n) / sum(sum(n)) OVER () AS share_pct
FROM ranked
GROUP BY place, family
