-- The team snapshots that have an id and a four-digit year.
SELECT id AS team_id, * EXCLUDE (id) REPLACE (try_cast(season AS INT) AS season)
FROM raw_teams
WHERE id IS NOT NULL AND regexp_full_match(season, '[0-9]{4}')
