-- Every column of the five raw tables, with its type and its table's row count.
SELECT 'raw_sports' AS table_name, column_name, column_type, n_rows
FROM (DESCRIBE raw_sports), (SELECT count(*) AS n_rows FROM raw_sports)
UNION ALL
SELECT 'raw_leagues', column_name, column_type, n_rows
FROM (DESCRIBE raw_leagues), (SELECT count(*) AS n_rows FROM raw_leagues)
UNION ALL
SELECT 'raw_seasons', column_name, column_type, n_rows
FROM (DESCRIBE raw_seasons), (SELECT count(*) AS n_rows FROM raw_seasons)
UNION ALL
SELECT 'raw_divisions', column_name, column_type, n_rows
FROM (DESCRIBE raw_divisions), (SELECT count(*) AS n_rows FROM raw_divisions)
UNION ALL
SELECT 'raw_teams', column_name, column_type, n_rows
FROM (DESCRIBE raw_teams), (SELECT count(*) AS n_rows FROM raw_teams)
