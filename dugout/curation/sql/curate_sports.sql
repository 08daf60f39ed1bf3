SELECT
    * EXCLUDE (raw),
    list_sort(list_filter([
        if(sport_id IS NULL, if(raw.id IS NULL, 'null:', 'type:') || 'sport_id', NULL),
        if(sort_order IS NULL, if(raw.sort_order IS NULL, 'null:', 'type:') || 'sort_order', NULL),
        if(sport_code IS NULL, 'null:sport_code', NULL),
        if(sport_name IS NULL, 'null:sport_name', NULL),
        if(sport_abbr IS NULL, 'null:sport_abbr', NULL),
        if(sport_link IS NULL, 'null:sport_link', NULL),
        if(count(*) OVER (PARTITION BY sport_id) > 1, 'primary_key', NULL),
        if(count(*) OVER (PARTITION BY sport_code) > 1, 'unique:sport_code', NULL),
        if(count(*) OVER (PARTITION BY sport_name) > 1, 'unique:sport_name', NULL),
        if(count(*) OVER (PARTITION BY sport_abbr) > 1, 'unique:sport_abbr', NULL),
        if(count(*) OVER (PARTITION BY sort_order) > 1, 'unique:sort_order', NULL),
        if(count(*) OVER (PARTITION BY sport_link) > 1, 'unique:sport_link', NULL),
        if(strlen(sport_code) > 3, 'length:sport_code', NULL),
        if(
            NOT regexp_matches(sport_link, '/api/v[0-9](\.[0-9])?(/[a-zA-Z0-9]+)+'),
            'pattern:sport_link', NULL
        )
    ], lambda rule: rule IS NOT NULL)) AS failed_rules
FROM (
    SELECT
        raw,
        try_cast(id AS UINTEGER)::BIGINT AS sport_id,
        code AS sport_code,
        name AS sport_name,
        abbreviation AS sport_abbr,
        try_cast(sort_order AS UINTEGER)::BIGINT AS sort_order,
        link AS sport_link
    FROM raw_sports AS raw
)
