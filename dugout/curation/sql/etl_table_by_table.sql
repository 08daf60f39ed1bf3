-- uses: row_fates, checked_team_rows, curate_leagues
WITH fates AS (
    SELECT table_name, fate FROM row_fates WHERE table_name <> 'team_seasons'
    UNION ALL
    SELECT
        'team_seasons',
        CASE
            WHEN is_unaffiliated OR row_rules <> [] THEN 'invalid'
            WHEN count(*) OVER (PARTITION BY team_id, season, league_id, is_unaffiliated) > 1
                THEN 'invalid'
            WHEN league_id <> -1
                AND league_id NOT IN (SELECT league_id FROM curate_leagues WHERE failed_rules = [])
                THEN 'orphaned'
            ELSE 'kept'
        END
    FROM checked_team_rows
),
verdicts AS (
    SELECT table_name AS step_name, fate = 'invalid' AS fails FROM fates
    UNION ALL
    SELECT 'sport_filter', fate = 'unmatched'
    FROM fates
    WHERE table_name IN ('sports', 'seasons') AND fate <> 'invalid'
    UNION ALL
    SELECT 'league_keys', fate = 'orphaned'
    FROM fates
    WHERE table_name IN ('leagues', 'divisions', 'seasons', 'team_seasons')
        AND fate IN ('orphaned', 'kept')
),
counts AS (
    SELECT
        step_no::INT AS step_no,
        step_name,
        count(fails) AS n_rows,
        count(*) FILTER (fails) AS n_failed
    FROM unnest([
        'sports', 'leagues', 'seasons', 'sport_filter', 'divisions', 'division_seasons',
        'teams', 'team_seasons', 'league_keys'
    ]) WITH ORDINALITY AS steps(step_name, step_no)
    LEFT JOIN verdicts USING (step_name)
    GROUP BY ALL
)
SELECT
    *,
    step_no IS NOT DISTINCT FROM (
        SELECT min(step_no) FROM counts WHERE n_failed > 0 AND step_name <> 'sport_filter'
    ) AS stops_run
FROM counts
