SELECT table_name, id, season, third_id, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM (
    SELECT 'raw_sports', id, NULL, NULL, to_json(raw) FROM raw_sports AS raw
    UNION ALL SELECT 'raw_leagues', id, NULL, NULL, to_json(raw) FROM raw_leagues AS raw
    UNION ALL SELECT 'raw_divisions', id, season, NULL, to_json(raw) FROM raw_divisions AS raw
    UNION ALL SELECT 'raw_seasons', id, season, sport_id, to_json(raw) FROM raw_seasons AS raw
    UNION ALL SELECT 'raw_teams', id, season, league_id, to_json(raw) FROM raw_teams AS raw
) AS rows(table_name, id, season, third_id, version)
GROUP BY ALL
HAVING count(*) > 1
