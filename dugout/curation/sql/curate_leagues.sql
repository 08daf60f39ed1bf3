SELECT
    * EXCLUDE (raw),
    list_sort(list_filter([
        if(league_id IS NULL, if(raw.id IS NULL, 'null:', 'type:') || 'league_id', NULL),
        if(last_season IS NULL, if(raw.season IS NULL, 'null:', 'type:') || 'last_season', NULL),
        if(sort_order IS NULL, if(raw.sort_order IS NULL, 'null:', 'type:') || 'sort_order', NULL),
        if(league_name IS NULL, 'null:league_name', NULL),
        if(league_abbr IS NULL, 'null:league_abbr', NULL),
        if(is_active IS NULL, 'null:is_active', NULL),
        if(league_link IS NULL, 'null:league_link', NULL),
        if(count(*) OVER (PARTITION BY league_id) > 1, 'primary_key', NULL),
        if(count(*) OVER (PARTITION BY league_abbr) > 1, 'unique:league_abbr', NULL),
        if(count(*) OVER (PARTITION BY sort_order) > 1, 'unique:sort_order', NULL),
        if(count(*) OVER (PARTITION BY league_link) > 1, 'unique:league_link', NULL),
        if(
            NOT regexp_matches(league_link, '/api/v[0-9](\.[0-9])?(/[a-zA-Z0-9]+)+'),
            'pattern:league_link', NULL
        )
    ], lambda rule: rule IS NOT NULL)) AS failed_rules
FROM (
    SELECT
        raw,
        try_cast(id AS UINTEGER)::BIGINT AS league_id,
        name AS league_name,
        CASE
            WHEN count(*) OVER (PARTITION BY abbreviation) > 1 AND season <> '2026'
                THEN abbreviation || ' (' || season || ')'
            ELSE abbreviation
        END AS league_abbr,
        try_cast(regexp_extract(season, '^[0-9]+$') AS UINTEGER)::BIGINT AS last_season,
        active AS is_active,
        try_cast(sort_order::HUGEINT + if(name LIKE '%CONCEBE%', 1, 0) AS UINTEGER)::BIGINT
            AS sort_order,
        link AS league_link
    FROM raw_leagues AS raw
)
