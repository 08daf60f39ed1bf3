-- uses: raw_cells, raw_columns
SELECT
    table_name,
    column_name,
    value AS raw_value,
    CASE
        WHEN (table_name, column_name) = ('raw_teams', 'league_id')
            THEN if(try_cast(value AS INTEGER) IS NULL, 'out_of_range', NULL)
        WHEN column_name = 'season' AND NOT regexp_full_match(value, '[0-9]+') THEN 'not_a_number'
        WHEN column_name = 'season' OR column_type = 'BIGINT'
            THEN if(try_cast(value AS UINTEGER) IS NULL, 'out_of_range', NULL)
        WHEN column_name LIKE '%date%'
            AND try_cast(regexp_extract(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) IS NULL
            THEN 'not_a_date'
    END AS reason,
    count(*) AS n_rows
FROM raw_cells
JOIN raw_columns USING (table_name, column_name)
WHERE reason IS NOT NULL
GROUP BY ALL
