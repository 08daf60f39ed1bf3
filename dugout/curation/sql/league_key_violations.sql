-- uses: row_fates
SELECT
    table_name,
    league_key AS league_id,
    count(*) AS n_rows,
    if(league_key IN (SELECT id FROM raw_leagues), 'invalid', 'absent') AS cause
FROM row_fates
WHERE fate = 'orphaned'
GROUP BY table_name, league_key
