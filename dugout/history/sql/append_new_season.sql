WITH teams AS (
    SELECT *, season IS NOT DISTINCT FROM '2026' AS is_new FROM raw_teams WHERE id IS NOT NULL
),
homes AS (
    SELECT
        id,
        first(location_name ORDER BY n_before DESC, location_name) FILTER (n_before > 0)
            AS old_home,
        first(location_name ORDER BY n_after DESC, location_name) AS new_home
    FROM (
        SELECT id, location_name, count(*) FILTER (NOT is_new) AS n_before, count(*) AS n_after
        FROM teams
        WHERE location_name IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY id
)
SELECT
    id AS team_id,
    season,
    coalesce(league_id, -1) AS league_id,
    if(is_new, 'insert', 'update') AS action,
    if(is_new, NULL, old_home) AS old_location,
    coalesce(teams.location_name, new_home) AS location_name
FROM teams
LEFT JOIN homes USING (id)
WHERE is_new OR (teams.location_name IS NULL AND old_home IS DISTINCT FROM new_home)
