SELECT
    division_id,
    season,
    list_sort(list_filter([
        if(division_id IS NULL, if(raw.id IS NULL, 'null:', 'type:') || 'division_id', NULL),
        if(season IS NULL, if(raw.season IS NULL, 'null:', 'type:') || 'season', NULL),
        if(count(*) OVER (PARTITION BY division_id, season) > 1, 'primary_key', NULL)
    ], lambda rule: rule IS NOT NULL)) AS failed_rules
FROM (
    SELECT
        raw,
        try_cast(id AS UINTEGER)::BIGINT AS division_id,
        try_cast(regexp_extract(season, '^[0-9]+$') AS UINTEGER)::BIGINT AS season
    FROM raw_divisions AS raw
)
