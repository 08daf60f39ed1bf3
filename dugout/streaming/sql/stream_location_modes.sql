SELECT
    id AS team_id,
    first(location_name ORDER BY n DESC, location_name) AS home_location,
    max(n) AS n_votes,
    sum(n)::BIGINT AS n_total,
    home_location IS DISTINCT FROM
        first(location_name ORDER BY n_landed DESC, location_name) FILTER (n_landed > 0) AS changed
FROM (
    SELECT id, location_name, count(*) AS n, count(*) FILTER (refresh_id IS NULL) AS n_landed
    FROM (
        SELECT DISTINCT id, location_name, refresh_id FROM team_refreshes
        UNION ALL
        SELECT id, location_name, NULL FROM raw_teams
    )
    WHERE id IS NOT NULL AND location_name IS NOT NULL
    GROUP BY id, location_name
)
GROUP BY id
HAVING sum(n) > sum(n_landed)
