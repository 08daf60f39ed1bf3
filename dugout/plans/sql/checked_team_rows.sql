-- The team history with every rule but its key checked, and whether each row had no league.
SELECT
    * EXCLUDE (raw),
    raw.league_id IS NULL AS is_unaffiliated,
    list_filter([
        if(team_id ISNULL, if(raw.id ISNULL, 'null:', 'type:') || 'team_id', NULL),
        if(season ISNULL, if(raw.season ISNULL, 'null:', 'type:') || 'season', NULL),
        if(sport_id ISNULL, if(raw.sport_id ISNULL, 'null:', 'type:') || 'sport_id', NULL),
        if(team_name ISNULL, 'null:team_name', NULL),
        if(team_code ISNULL, 'null:team_code', NULL),
        if(league_id ISNULL, 'type:league_id', NULL),
        if(raw.division_id NOTNULL AND division_id ISNULL, 'type:division_id', NULL),
        if(raw.venue_id NOTNULL AND venue_id ISNULL, 'type:venue_id', NULL),
        if(raw.spring_league_id NOTNULL AND spring_league_id ISNULL, 'type:spring_league_id', NULL),
        if(raw.spring_venue_id NOTNULL AND spring_venue_id ISNULL, 'type:spring_venue_id', NULL),
        if(raw.parent_org_id NOTNULL AND parent_org_id ISNULL, 'type:parent_org_id', NULL)
    ], lambda rule: rule IS NOT NULL) AS row_rules
FROM (
    SELECT
        raw,
        try_cast(id AS UINTEGER)::BIGINT AS team_id,
        try_cast(regexp_extract(season, '^[0-9]+$') AS UINTEGER)::BIGINT AS season,
        name AS team_name,
        team_code,
        try_cast(coalesce(league_id, -1) AS INTEGER)::BIGINT AS league_id,
        try_cast(sport_id AS UINTEGER)::BIGINT AS sport_id,
        try_cast(division_id AS UINTEGER)::BIGINT AS division_id,
        coalesce(location_name, home) AS location_name,
        try_cast(venue_id AS UINTEGER)::BIGINT AS venue_id,
        try_cast(spring_league_id AS UINTEGER)::BIGINT AS spring_league_id,
        try_cast(spring_venue_id AS UINTEGER)::BIGINT AS spring_venue_id,
        try_cast(parent_org_id AS UINTEGER)::BIGINT AS parent_org_id
    FROM raw_teams AS raw
    LEFT JOIN (
        SELECT id, location_name AS home
        FROM raw_teams
        WHERE location_name IS NOT NULL
        GROUP BY id, location_name
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, location_name) = 1
    ) USING (id)
)
