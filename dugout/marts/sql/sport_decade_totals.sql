-- uses: team_years
SELECT
    ['sport_decade', 'sport', 'decade', 'all'][grouping(sport_id, decade) + 1] AS grain,
    sport_id,
    decade,
    count(DISTINCT (team_id, season)) AS n_team_seasons,
    count(DISTINCT team_id) AS n_teams,
    count(DISTINCT league_id) AS n_leagues,
    count(DISTINCT venue_id) AS n_venues,
    count(DISTINCT team_id) FILTER (league_id IS NULL) AS n_unaffiliated
FROM (SELECT *, season // 10 * 10 AS decade FROM team_years WHERE sport_id IS NOT NULL)
GROUP BY CUBE (sport_id, decade)
HAVING count(*) > 0
