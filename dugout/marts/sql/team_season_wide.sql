-- uses: curate_team_seasons, curate_sports, curate_leagues, curate_divisions, checked_seasons
SELECT
    t.team_id, t.season, t.league_id, t.team_name, t.location_name,
    sport_name, league_name, league_abbr, division_name, n_games, regular_start, regular_end,
    (
        SELECT parent.team_name
        FROM curate_team_seasons AS parent
        WHERE parent.failed_rules = []
            AND parent.team_id = t.parent_org_id AND parent.season = t.season
        ORDER BY parent.league_id
        LIMIT 1
    ) AS parent_name
FROM curate_team_seasons AS t
LEFT JOIN (FROM curate_sports WHERE failed_rules = []) USING (sport_id)
LEFT JOIN (FROM curate_leagues WHERE failed_rules = []) USING (league_id)
LEFT JOIN (FROM curate_divisions WHERE failed_rules = []) USING (division_id, league_id)
LEFT JOIN (FROM checked_seasons WHERE failed_rules = []) USING (league_id, season, sport_id)
WHERE t.failed_rules = []
