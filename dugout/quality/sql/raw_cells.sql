-- Every non-null value of the five raw tables, as text.
UNPIVOT (
    SELECT 'raw_sports' AS table_name, COLUMNS(*)::VARCHAR FROM raw_sports
    UNION ALL BY NAME SELECT 'raw_leagues' AS table_name, COLUMNS(*)::VARCHAR FROM raw_leagues
    UNION ALL BY NAME SELECT 'raw_seasons' AS table_name, COLUMNS(*)::VARCHAR FROM raw_seasons
    UNION ALL BY NAME SELECT 'raw_divisions' AS table_name, COLUMNS(*)::VARCHAR FROM raw_divisions
    UNION ALL BY NAME SELECT 'raw_teams' AS table_name, COLUMNS(*)::VARCHAR FROM raw_teams
)
ON COLUMNS(* EXCLUDE (table_name))
INTO NAME column_name VALUE value
