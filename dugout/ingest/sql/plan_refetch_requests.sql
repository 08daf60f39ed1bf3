-- uses: season_coverage_gaps
SELECT
    if(entity = 'league', 'seasons', entity || 's') AS dataset,
    CASE WHEN year BETWEEN first_year AND 2026 THEN
        '/api/v1/' || entity || 's?'
            || if(entity = 'league', 'hydrate=schedule&seasons=', 'season=') || year
    END AS url,
    year::INT AS season,
    count(*) AS n_missing_ids
FROM season_coverage_gaps
JOIN (VALUES ('league', 1894), ('division', 1963), ('team', 1871)) AS firsts(entity, first_year)
    USING (entity),
    generate_series(gap_start, gap_end) AS years(year)
GROUP BY entity, first_year, year
