-- uses: team_years
WITH RECURSIVE links AS (
    SELECT team_id, season, min(parent_org_id) AS parent FROM team_years GROUP BY ALL
),
walks AS (
    SELECT team_id, season, [team_id] AS path FROM links
    UNION ALL
    SELECT walks.team_id, walks.season, list_append(path, parent)
    FROM walks
    JOIN links ON links.season = walks.season AND links.team_id = path[-1]
    WHERE parent IS NOT NULL AND NOT list_contains(path, parent)
)
SELECT
    walks.team_id,
    walks.season,
    CASE
        WHEN links.team_id IS NULL THEN 'dangling' WHEN parent IS NULL THEN 'root' ELSE 'ring'
    END AS outcome,
    if(outcome = 'ring', NULL, path[-1]) AS root_id,
    if(outcome = 'ring', NULL, len(path) - 1)::INT AS depth
FROM (SELECT team_id, season, arg_max(path, len(path)) AS path FROM walks GROUP BY ALL) AS walks
LEFT JOIN links ON links.season = walks.season AND links.team_id = path[-1]
