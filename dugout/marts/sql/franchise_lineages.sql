-- uses: team_years
WITH RECURSIVE lives AS (
    SELECT team_id, min(season) AS born, max(season) AS ended FROM team_years GROUP BY team_id
),
successions AS (
    SELECT DISTINCT earlier.team_id AS a, later.team_id AS b
    FROM (FROM team_years JOIN lives USING (team_id) WHERE season = ended) AS earlier
    JOIN (FROM team_years JOIN lives USING (team_id) WHERE season = born) AS later
        USING (venue_id, location_name)
    WHERE later.season = earlier.season + 1
),
reached AS (
    SELECT team_id, team_id AS other FROM lives
    UNION
    SELECT team_id, b
    FROM reached
    JOIN (FROM successions UNION SELECT b, a FROM successions) ON a = other
)
SELECT
    reached.team_id,
    min(other) AS franchise_id,
    count(*) AS n_teams,
    min(born) AS first_season,
    max(ended) AS last_season
FROM reached
JOIN lives ON lives.team_id = other
GROUP BY reached.team_id
