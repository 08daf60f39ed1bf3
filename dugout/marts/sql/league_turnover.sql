-- uses: team_years
WITH members AS (
    SELECT DISTINCT team_id, season, coalesce(league_id, -1) AS league_id FROM team_years
),
classified AS (
    SELECT
        m.*,
        CASE
            WHEN bool_or(o.season = m.season - 1 AND o.league_id = m.league_id) THEN 'stayed'
            WHEN bool_or(o.season = m.season - 1) THEN 'moved_in'
            WHEN bool_or(o.season < m.season) THEN 'returned'
            ELSE 'new'
        END AS class,
        bool_or(o.season = m.season + 1 AND o.league_id = m.league_id) AS stays_on
    FROM members AS m
    JOIN members AS o USING (team_id)
    GROUP BY m.team_id, m.season, m.league_id
)
SELECT
    league_id,
    season,
    count(*) AS n_teams,
    count(*) FILTER (class = 'stayed') AS n_stayed,
    count(*) FILTER (class = 'moved_in') AS n_moved_in,
    count(*) FILTER (class = 'returned') AS n_returned,
    count(*) FILTER (class = 'new') AS n_new,
    count(*) FILTER (NOT stays_on) AS n_leaving
FROM classified
GROUP BY league_id, season
