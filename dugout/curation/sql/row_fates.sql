-- What the pipeline's three stages do with each row.
-- uses: checked_rows, sport_season_rejects, curate_leagues
SELECT
    *,
    CASE
        WHEN failed_rules <> [] THEN 'invalid'
        WHEN sport_key IN (SELECT sport_id FROM sport_season_rejects) THEN 'unmatched'
        WHEN league_key <> -1
            AND league_key NOT IN (SELECT league_id FROM curate_leagues WHERE failed_rules = [])
            THEN 'orphaned'
        ELSE 'kept'
    END AS fate
FROM checked_rows
