-- uses: raw_cells, raw_columns
SELECT
    table_name,
    column_name,
    n_rows,
    n_rows - coalesce(sum(n), 0)::BIGINT AS n_null,
    count(value) AS n_distinct,
    count(*) FILTER (n > 1) AS n_repeated,
    max(strlen(value)) FILTER (column_type = 'VARCHAR') AS max_bytes
FROM raw_columns
LEFT JOIN (SELECT *, count(*) AS n FROM raw_cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, n_rows
