-- The rows of all seven tables, with the keys that the pipeline enforces in each.
-- uses: curate_sports, curate_leagues, curate_seasons, curate_divisions
-- uses: curate_division_seasons, curate_teams, curate_team_seasons
SELECT *
FROM (
    SELECT 'sports', sport_id, NULL, sport_id, NULL, failed_rules FROM curate_sports
    UNION ALL
    SELECT 'leagues', league_id, NULL, NULL, league_id, failed_rules FROM curate_leagues
    UNION ALL
    SELECT 'seasons', league_id, season, sport_id, league_id, failed_rules FROM curate_seasons
    UNION ALL
    SELECT 'divisions', division_id, NULL, NULL, league_id, failed_rules FROM curate_divisions
    UNION ALL
    SELECT 'division_seasons', division_id, season, NULL, NULL, failed_rules
    FROM curate_division_seasons
    UNION ALL
    SELECT 'teams', team_id, NULL, NULL, NULL, failed_rules FROM curate_teams
    UNION ALL
    SELECT 'team_seasons', team_id, season, NULL, league_id, failed_rules FROM curate_team_seasons
) AS rows(table_name, entity_id, season, sport_key, league_key, failed_rules)
