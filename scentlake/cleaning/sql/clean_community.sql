WITH read AS (
    SELECT *,
        try_cast(regexp_extract(trim(year_raw, {WS}), '^[+-]?\d+$') AS INTEGER) AS any_year,
        try_cast(regexp_extract(trim(rating_raw, {WS}), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS any_rating,
        try_cast(regexp_extract(translate(trim(votes_raw, {WS}), ',.', ''), '^[+-]?\d+$') AS BIGINT) AS votes,
        [
            try_cast(trunc(
                try_cast(regexp_extract(replace(trim(shown, {WS}), ',', ''), '^([+-]?(\d+\.?\d*|\.\d+))[kK]?$', 1) AS DOUBLE)
                * CASE WHEN contains(lower(shown), 'k') THEN 1000 ELSE 1 END
            ) AS BIGINT)
            FOR shown IN [
                votes_love_raw, votes_like_raw, votes_ok_raw, votes_dislike_raw, votes_hate_raw,
                season_spring_raw, season_summer_raw, season_fall_raw, season_winter_raw, wear_day_raw, wear_night_raw
            ]
        ] AS n
    FROM raw_community
)
SELECT row_id, scrape_date, name, brand, category, page_url,
    CASE WHEN any_year BETWEEN 1900 AND 2030 THEN any_year END AS year,
    CASE WHEN any_rating BETWEEN 0 AND 5 THEN any_rating END AS rating,
    votes,
    coalesce(lower(trim(gender_raw, {WS})), 'unknown') AS gender,
    coalesce(trim(family, {WS}), '') AS family,
    coalesce(trim(main_accords_raw, {WS}), '') AS main_accords,
    coalesce(trim(perfumers, {WS}), '') AS perfumers,
    coalesce(trim(top_notes_raw, {WS}), '') AS top_notes,
    coalesce(trim(middle_notes_raw, {WS}), '') AS middle_notes,
    coalesce(trim(base_notes_raw, {WS}), '') AS base_notes,
    n[1] AS votes_love, n[2] AS votes_like, n[3] AS votes_ok, n[4] AS votes_dislike, n[5] AS votes_hate,
    n[6] AS season_spring, n[7] AS season_summer, n[8] AS season_fall, n[9] AS season_winter,
    n[10] AS wear_day, n[11] AS wear_night
FROM read
WHERE any_rating BETWEEN 0 AND 5 OR votes IS NOT NULL
