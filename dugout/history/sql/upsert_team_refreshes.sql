-- uses: latest_refreshes
WITH landed AS (
    SELECT DISTINCT ON (id, season, league_id) *
    FROM (SELECT * REPLACE (coalesce(league_id, -1) AS league_id) FROM raw_teams)
    WHERE id IS NOT NULL AND season IS NOT NULL
    ORDER BY name, team_code, location_name, sport_id, division_id, venue_id, parent_org_id
)
SELECT
    id AS team_id, season, league_id,
    name, team_code, location_name, sport_id, division_id, venue_id, parent_org_id,
    origin, refresh_id
FROM (
    SELECT *, 'landed' AS origin
    FROM landed ANTI JOIN latest_refreshes USING (id, season, league_id)
    UNION ALL BY NAME
    SELECT *, 'updated' AS origin
    FROM latest_refreshes SEMI JOIN landed USING (id, season, league_id)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS origin
    FROM latest_refreshes ANTI JOIN landed USING (id, season, league_id)
)
