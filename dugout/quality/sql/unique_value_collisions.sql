-- uses: curate_sports, curate_leagues, curate_divisions, curate_teams
SELECT
    table_name,
    column_name,
    value,
    count(*) AS n_rows,
    count(DISTINCT id) AS n_ids,
    min(id) AS min_id,
    max(id) AS max_id
FROM (
    SELECT 'sports', 'sport_code', sport_code, sport_id FROM curate_sports
    UNION ALL SELECT 'sports', 'sport_name', sport_name, sport_id FROM curate_sports
    UNION ALL SELECT 'sports', 'sport_abbr', sport_abbr, sport_id FROM curate_sports
    UNION ALL SELECT 'sports', 'sort_order', sort_order::VARCHAR, sport_id FROM curate_sports
    UNION ALL SELECT 'sports', 'sport_link', sport_link, sport_id FROM curate_sports
    UNION ALL SELECT 'leagues', 'league_abbr', league_abbr, league_id FROM curate_leagues
    UNION ALL SELECT 'leagues', 'sort_order', sort_order::VARCHAR, league_id FROM curate_leagues
    UNION ALL SELECT 'leagues', 'league_link', league_link, league_id FROM curate_leagues
    UNION ALL SELECT 'divisions', 'division_name', division_name, division_id FROM curate_divisions
    UNION ALL SELECT 'divisions', 'division_link', division_link, division_id FROM curate_divisions
    UNION ALL SELECT 'teams', 'team_link', team_link, team_id FROM curate_teams
) AS cells(table_name, column_name, value, id)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
