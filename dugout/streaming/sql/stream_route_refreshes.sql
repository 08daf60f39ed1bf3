SELECT refresh_id, team_id, if(failed_rules = [], 'accepted', 'quarantined') AS route, failed_rules
FROM (
    SELECT DISTINCT
        refresh_id,
        id AS team_id,
        list_sort(list_distinct([
            if(id IS NULL, 'null:id', NULL),
            if(season IS NULL, 'null:season', NULL),
            if(name IS NULL, 'null:name', NULL),
            if(team_code IS NULL, 'null:team_code', NULL),
            if(sport_id IS NULL, 'null:sport_id', NULL),
            if(active IS NULL, 'null:active', NULL),
            if(link IS NULL, 'null:link', NULL),
            if(
                season NOTNULL AND try_cast(regexp_extract(season, '^[0-9]+$') AS UINTEGER) ISNULL,
                'type:season', NULL
            ),
            if(
                NOT regexp_matches(link, '/api/v[0-9](\.[0-9])?(/[a-zA-Z0-9]+)+'),
                'pattern:link', NULL
            ),
            if(
                league_id <> -1 AND league_id NOT IN (SELECT id FROM raw_leagues WHERE id NOTNULL),
                'unknown_league', NULL
            )
        ])) AS failed_rules
    FROM team_refreshes
)
