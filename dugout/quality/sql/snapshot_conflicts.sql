SELECT
    entity,
    id,
    attribute,
    value,
    count(*) AS n_rows,
    min(try_cast(regexp_extract(season, '^[0-9]{4}$') AS INT)) AS first_season,
    max(try_cast(regexp_extract(season, '^[0-9]{4}$') AS INT)) AS last_season
FROM (
    SELECT 'team', id, season, 'active', active::VARCHAR FROM raw_teams
    UNION ALL SELECT 'team', id, season, 'link', link FROM raw_teams
    UNION ALL SELECT 'division', id, season, 'active', active::VARCHAR FROM raw_divisions
    UNION ALL SELECT 'division', id, season, 'link', link FROM raw_divisions
    UNION ALL SELECT 'division', id, season, 'league_id', league_id::VARCHAR FROM raw_divisions
) AS cells(entity, id, season, attribute, value)
WHERE id IS NOT NULL
GROUP BY entity, id, attribute, value
QUALIFY count(*) OVER (PARTITION BY entity, id, attribute) > 1
