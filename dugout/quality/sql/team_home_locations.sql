SELECT
    id AS team_id,
    min(location_name) FILTER (votes = most) AS home_location,
    max(votes) AS n_votes,
    count(location_name) FILTER (votes = most) AS n_tied,
    count(location_name) AS n_locations,
    sum(n_rows - votes)::BIGINT AS n_missing
FROM (
    SELECT
        id,
        location_name,
        count(*) AS n_rows,
        count(location_name) AS votes,
        max(count(location_name)) OVER (PARTITION BY id) AS most
    FROM raw_teams
    WHERE id IS NOT NULL
    GROUP BY id, location_name
)
GROUP BY id
