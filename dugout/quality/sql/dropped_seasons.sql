SELECT
    *,
    (
        SELECT count(DISTINCT t.id)
        FROM raw_teams AS t
        WHERE t.league_id = losses.league_id AND t.season = losses.season AND losses.n_left = 0
    ) AS n_teams_affected
FROM (
    SELECT
        id AS league_id,
        season,
        count(*) FILTER (num_games IS NULL OR num_teams IS NULL) AS n_dropped,
        count(*) FILTER (num_games IS NULL) AS n_no_games,
        count(*) FILTER (num_teams IS NULL) AS n_no_teams,
        count(*) - n_dropped AS n_left
    FROM raw_seasons
    GROUP BY id, season
) AS losses
WHERE n_dropped > 0
