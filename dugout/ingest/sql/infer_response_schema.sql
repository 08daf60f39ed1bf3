-- uses: judged_responses, list_elements, flatten_response_records
SELECT
    dataset,
    path,
    n_records,
    n_present,
    kinds,
    CASE
        WHEN len(kinds) = 1 THEN kinds[1]
        WHEN kinds = ['decimal', 'integer'] THEN 'decimal'
        ELSE 'string'
    END AS column_type
FROM (
    SELECT dataset, path, count(*) AS n_present, list_sort(list(DISTINCT kind)) AS kinds
    FROM flatten_response_records
    GROUP BY dataset, path
)
JOIN (
    SELECT dataset, count(*) AS n_records
    FROM list_elements
    JOIN judged_responses USING (response_id)
    WHERE json_type(element) = 'OBJECT'
    GROUP BY dataset
) USING (dataset)
