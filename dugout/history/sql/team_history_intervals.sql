-- uses: team_years
WITH states AS (
    SELECT DISTINCT ON (team_id, season) team_id, season, name, league_id, venue_id, parent_org_id
    FROM team_years
    ORDER BY name, league_id, venue_id, parent_org_id
),
runs AS (
    SELECT * EXCLUDE (season), min(season) AS first_season, max(season) AS last_season
    FROM (
        SELECT
            *,
            season - row_number() OVER (
                PARTITION BY team_id, name, league_id, venue_id, parent_org_id ORDER BY season
            ) AS run
        FROM states
    )
    GROUP BY ALL
)
SELECT
    team_id,
    (row_number() OVER (PARTITION BY team_id ORDER BY first_season))::INT AS version,
    first_season,
    last_season,
    name AS team_name,
    league_id,
    venue_id,
    parent_org_id,
    last_season = max(last_season) OVER (PARTITION BY team_id) AS is_latest
FROM runs
