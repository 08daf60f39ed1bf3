SELECT
    dataset,
    id,
    link,
    CASE
        WHEN link IS NULL THEN 'missing'
        WHEN found = '' THEN 'no_match'
        WHEN id IS NULL OR target <> '/' || dataset || '/' || id THEN 'wrong_target'
    END AS problem,
    api_version,
    target,
    count(*) AS n_rows
FROM (
    SELECT
        *,
        regexp_extract(link, '/api/v[0-9](\.[0-9])?(/[a-zA-Z0-9]+)+') AS found,
        nullif(split_part(found[7:], '/', 1), '') AS api_version,
        substr(found, 7 + length(api_version)) AS target
    FROM (
        SELECT 'sports' AS dataset, id, link FROM raw_sports
        UNION ALL SELECT 'leagues', id, link FROM raw_leagues
        UNION ALL SELECT 'divisions', id, link FROM raw_divisions
        UNION ALL SELECT 'teams', id, link FROM raw_teams
    )
)
WHERE problem IS NOT NULL
GROUP BY ALL
