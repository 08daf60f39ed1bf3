-- uses: team_years
SELECT
    parent_org_id,
    season,
    (
        SELECT min(name)
        FROM team_years AS parent
        WHERE parent.team_id = t.parent_org_id AND parent.season = t.season
    ) AS parent_name,
    count(DISTINCT team_id) AS n_affiliates,
    count(DISTINCT sport_id) AS n_sports,
    count(DISTINCT team_id) FILTER (was_affiliate IS NULL) AS n_gained
FROM team_years AS t
LEFT JOIN (
    SELECT DISTINCT team_id, parent_org_id, season + 1 AS season, true AS was_affiliate
    FROM team_years
) USING (team_id, parent_org_id, season)
WHERE parent_org_id <> team_id
GROUP BY t.parent_org_id, t.season
