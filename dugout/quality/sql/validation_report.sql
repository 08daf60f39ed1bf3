-- uses: checked_rows
SELECT table_name, rule_name, count(*) AS n_failed, count(*) FILTER (is_only) AS n_only, n_rows
FROM (
    SELECT
        table_name,
        unnest(failed_rules) AS rule_name,
        len(failed_rules) = 1 AS is_only,
        count(*) OVER (PARTITION BY table_name) AS n_rows
    FROM checked_rows
)
GROUP BY ALL
