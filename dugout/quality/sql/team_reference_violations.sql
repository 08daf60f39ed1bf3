SELECT column_name, missing_id, count(*) AS n_rows, count(DISTINCT id) AS n_teams
FROM (
    SELECT 'sport_id' AS column_name, t.sport_id AS missing_id, t.id
    FROM raw_teams AS t ANTI JOIN raw_sports AS other ON other.id = t.sport_id
    UNION ALL
    SELECT 'league_id', nullif(t.league_id, -1), t.id
    FROM raw_teams AS t ANTI JOIN raw_leagues AS other ON other.id = t.league_id
    UNION ALL
    SELECT 'spring_league_id', t.spring_league_id, t.id
    FROM raw_teams AS t ANTI JOIN raw_leagues AS other ON other.id = t.spring_league_id
    UNION ALL
    SELECT 'division_id', t.division_id, t.id
    FROM raw_teams AS t ANTI JOIN raw_divisions AS other ON other.id = t.division_id
    UNION ALL
    SELECT 'parent_org_id', t.parent_org_id, t.id
    FROM raw_teams AS t ANTI JOIN raw_teams AS other ON other.id = t.parent_org_id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
