-- uses: extract_sports as raw_sports, extract_leagues as raw_leagues, extract_teams as raw_teams
-- uses: extract_seasons as raw_seasons, extract_divisions as raw_divisions
-- uses: table_names, etl_warm_run
SELECT table_name, n_landed, etl_warm_run.* EXCLUDE (table_name)
FROM etl_warm_run
JOIN table_names USING (table_name)
JOIN (
    SELECT 'sports' AS dataset, count(*) AS n_landed FROM raw_sports
    UNION ALL SELECT 'leagues', count(*) FROM raw_leagues
    UNION ALL SELECT 'seasons', count(*) FROM raw_seasons
    UNION ALL SELECT 'divisions', count(*) FROM raw_divisions
    UNION ALL SELECT 'teams', count(*) FROM raw_teams
) USING (dataset)
