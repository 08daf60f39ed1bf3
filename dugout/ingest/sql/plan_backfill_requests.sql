WITH per_sport AS (
    SELECT 'divisions' AS dataset, 'divisions?season=' || year AS request, year
    FROM generate_series(1963, 2026) AS years(year)
    UNION ALL
    SELECT 'teams', 'teams?season=' || year, year
    FROM generate_series(1871, 2026) AS years(year)
    UNION ALL
    SELECT
        'seasons',
        'leagues?hydrate=schedule&seasons=' || string_agg(year, ',' ORDER BY year DESC),
        NULL
    FROM generate_series(1894, 2026) AS years(year)
),
requests AS (
    SELECT dataset, request, year, sport_id
    FROM per_sport, (SELECT id FROM raw_sports WHERE id > 0 UNION SELECT NULL) AS sports(sport_id)
    UNION ALL
    VALUES
        ('sports', 'sports', NULL, NULL),
        ('sports', 'sports', NULL, 15),
        ('sports', 'sports', NULL, 5442),
        ('leagues', 'leagues', NULL, NULL)
)
SELECT
    dataset,
    concat('/api/v1/', request, if(dataset = 'sports', '?', '&') || 'sportId=' || sport_id) AS url,
    year::INT AS season,
    sport_id
FROM requests
