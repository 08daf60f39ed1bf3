SELECT
    league_id,
    try_cast(season AS INT) AS season,
    max(num_teams) AS n_declared,
    count(DISTINCT team_id) AS n_listed,
    CASE
        WHEN count(is_calendar) = 0 THEN 'no_calendar'
        WHEN n_declared IS NULL THEN 'undeclared'
        WHEN n_listed = n_declared THEN 'match'
        WHEN n_listed < n_declared THEN 'too_few'
        ELSE 'too_many'
    END AS verdict
FROM (
    SELECT id AS league_id, season, num_teams, true AS is_calendar FROM raw_seasons
    UNION ALL BY NAME
    SELECT league_id, season, id AS team_id FROM raw_teams
)
WHERE league_id IS NOT NULL AND regexp_full_match(season, '[0-9]{4}')
GROUP BY league_id, season
