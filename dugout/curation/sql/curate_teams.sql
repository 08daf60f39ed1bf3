SELECT
    team_id,
    team_link,
    is_active,
    list_sort(list_filter([
        if(team_id IS NULL, if(id IS NULL, 'null:', 'type:') || 'team_id', NULL),
        if(team_link IS NULL, 'null:team_link', NULL),
        if(is_active IS NULL, 'null:is_active', NULL),
        if(count(*) OVER (PARTITION BY team_id) > 1, 'primary_key', NULL),
        if(count(*) OVER (PARTITION BY team_link) > 1, 'unique:team_link', NULL),
        if(
            NOT regexp_matches(team_link, '/api/v[0-9](\.[0-9])?(/[a-zA-Z0-9]+)+'),
            'pattern:team_link', NULL
        )
    ], lambda rule: rule IS NOT NULL)) AS failed_rules
FROM (
    SELECT DISTINCT
        id, try_cast(id AS UINTEGER)::BIGINT AS team_id, link AS team_link, active AS is_active
    FROM raw_teams
)
