-- uses: curate_sports, curate_seasons
SELECT 'seasons' AS table_name, sport_id, league_id, season, 'unknown_sport' AS reason
FROM curate_seasons
WHERE failed_rules = []
    AND sport_id NOT IN (SELECT sport_id FROM curate_sports WHERE failed_rules = [])
UNION ALL
SELECT 'sports', sport_id, NULL, NULL, 'no_season'
FROM curate_sports
WHERE failed_rules = []
    AND sport_id NOT IN (SELECT sport_id FROM curate_seasons WHERE failed_rules = [])
