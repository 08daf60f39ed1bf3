SELECT
    d.id AS division_id,
    coalesce(d.name, l.name || '(' || d.id || ')') AS candidate,
    count(*) AS n_votes,
    count(*) FILTER (d.name IS NULL) AS n_unnamed,
    count(*) = max(count(*)) OVER (PARTITION BY d.id) AS wins
FROM raw_divisions AS d
LEFT JOIN raw_leagues AS l ON l.id = d.league_id
WHERE d.id IS NOT NULL
GROUP BY d.id, candidate
