-- uses: latest_refreshes
SELECT
    r.id AS team_id,
    r.season,
    r.league_id,
    column_name,
    refresh_id,
    min(old_text) AS old_value,
    new_value
FROM latest_refreshes AS r
JOIN raw_teams AS t
    ON t.id = r.id AND t.season = r.season AND coalesce(t.league_id, -1) = r.league_id,
LATERAL (
    VALUES
        ('name', t.name, r.name),
        ('team_code', t.team_code, r.team_code),
        ('location_name', t.location_name, r.location_name),
        ('sport_id', t.sport_id::TEXT, r.sport_id::TEXT),
        ('division_id', t.division_id::TEXT, r.division_id::TEXT),
        ('venue_id', t.venue_id::TEXT, r.venue_id::TEXT),
        ('parent_org_id', t.parent_org_id::TEXT, r.parent_org_id::TEXT),
        ('active', t.active::TEXT, r.active::TEXT)
) AS cell(column_name, old_text, new_value)
GROUP BY ALL
HAVING bool_and(old_text IS DISTINCT FROM new_value)
