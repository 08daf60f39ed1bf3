SELECT
    league_id,
    listed_sport_id,
    played_sport_id,
    coalesce(n_votes, 0) AS n_votes,
    coalesce(n_total, 0)::BIGINT AS n_total,
    CASE
        WHEN played_sport_id IS NULL THEN 'no_evidence'
        WHEN listed_sport_id IS NULL THEN 'suggested'
        WHEN listed_sport_id = played_sport_id THEN 'confirmed'
        ELSE 'contradicted'
    END AS verdict
FROM (SELECT id AS league_id, min(sport_id) AS listed_sport_id FROM raw_leagues GROUP BY id)
LEFT JOIN (
    SELECT DISTINCT ON (league_id)
        league_id,
        sport_id AS played_sport_id,
        count(*) AS n_votes,
        sum(count(*)) OVER (PARTITION BY league_id) AS n_total
    FROM (
        SELECT id AS league_id, sport_id FROM raw_seasons
        UNION ALL SELECT league_id, sport_id FROM raw_divisions
        UNION ALL SELECT league_id, sport_id FROM raw_teams
    )
    WHERE sport_id IS NOT NULL
    GROUP BY league_id, sport_id
    ORDER BY n_votes DESC, sport_id
) USING (league_id)
WHERE league_id IS NOT NULL
