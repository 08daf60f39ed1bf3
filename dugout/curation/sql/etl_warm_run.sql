-- uses: table_names, row_fates
SELECT
    table_name,
    count(fate) AS n_built,
    count(*) FILTER (fate = 'invalid') AS n_invalid,
    count(*) FILTER (fate = 'unmatched') AS n_unmatched,
    count(*) FILTER (fate = 'orphaned') AS n_orphaned,
    count(*) FILTER (fate = 'kept') AS n_kept
FROM table_names
LEFT JOIN row_fates USING (table_name)
GROUP BY table_name
