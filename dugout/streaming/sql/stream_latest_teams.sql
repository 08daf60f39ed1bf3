-- uses: latest_refreshes
SELECT
    id AS team_id, season, league_id, refresh_id, fetched_at, first_fetched_at,
    name, location_name, venue_id, parent_org_id, active
FROM latest_refreshes
