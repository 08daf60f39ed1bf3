WITH present AS (
    SELECT DISTINCT entity, id, try_cast(season AS INT) AS year
    FROM (
        SELECT 'league' AS entity, id, season FROM raw_seasons
        UNION ALL SELECT 'division', id, season FROM raw_divisions
        UNION ALL SELECT 'team', id, season FROM raw_teams
    )
    WHERE id IS NOT NULL AND regexp_full_match(season, '[0-9]{4}')
)
SELECT
    entity,
    id,
    year + 1 AS gap_start,
    next_year - 1 AS gap_end,
    (count(*) OVER (PARTITION BY entity, id, run))::INT AS years_before
FROM (
    SELECT *, lead(year) OVER in_order AS next_year, year - row_number() OVER in_order AS run
    FROM present
    WINDOW in_order AS (PARTITION BY entity, id ORDER BY year)
)
QUALIFY gap_start <= gap_end
