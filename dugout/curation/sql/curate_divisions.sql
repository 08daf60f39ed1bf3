-- uses: division_name_votes
SELECT
    * EXCLUDE (raw),
    list_sort(list_filter([
        if(division_id IS NULL, if(raw.id IS NULL, 'null:', 'type:') || 'division_id', NULL),
        if(league_id IS NULL, if(raw.league_id IS NULL, 'null:', 'type:') || 'league_id', NULL),
        if(division_name IS NULL, 'null:division_name', NULL),
        if(is_active IS NULL, 'null:is_active', NULL),
        if(division_link IS NULL, 'null:division_link', NULL),
        if(count(*) OVER (PARTITION BY division_id, league_id) > 1, 'primary_key', NULL),
        if(count(*) OVER (PARTITION BY division_name) > 1, 'unique:division_name', NULL),
        if(count(*) OVER (PARTITION BY division_link) > 1, 'unique:division_link', NULL),
        if(
            NOT regexp_matches(division_link, '/api/v[0-9](\.[0-9])?(/[a-zA-Z0-9]+)+'),
            'pattern:division_link', NULL
        )
    ], lambda rule: rule IS NOT NULL)) AS failed_rules
FROM (
    SELECT
        raw,
        try_cast(id AS UINTEGER)::BIGINT AS division_id,
        division_name,
        try_cast(league_id AS UINTEGER)::BIGINT AS league_id,
        active AS is_active,
        link AS division_link
    FROM (SELECT DISTINCT id, league_id, active, link FROM raw_divisions) AS raw
    LEFT JOIN (
        SELECT
            division_id AS id,
            coalesce(string_agg(candidate, ' | ' ORDER BY candidate), '') AS division_name
        FROM division_name_votes
        WHERE wins
        GROUP BY division_id
    ) USING (id)
)
