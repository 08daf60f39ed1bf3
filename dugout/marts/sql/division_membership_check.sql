-- uses: team_years
SELECT
    m.*,
    CASE
        WHEN m.division_id NOT IN (SELECT id FROM raw_divisions WHERE id IS NOT NULL)
            THEN 'unknown_division'
        WHEN count(d.id) = 0 THEN 'not_that_season'
        ELSE 'other_league'
    END AS problem,
    min(d.league_id) AS division_league_id
FROM (
    SELECT DISTINCT team_id, season, coalesce(league_id, -1) AS league_id, division_id
    FROM team_years
    WHERE division_id IS NOT NULL
) AS m
LEFT JOIN (SELECT id, season, coalesce(league_id, -1) AS league_id FROM raw_divisions) AS d
    ON d.id = m.division_id AND d.season = printf('%04d', m.season)
GROUP BY m.team_id, m.season, m.league_id, m.division_id
HAVING count(*) FILTER (d.league_id = m.league_id) = 0
