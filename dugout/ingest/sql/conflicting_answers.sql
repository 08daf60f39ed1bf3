-- uses: judged_responses, record_leaves
WITH answers AS (
    SELECT url, response_id, list_distinct(list(record)) AS records
    FROM judged_responses
    LEFT JOIN (
        SELECT response_id, to_json(list([path, kind, value] ORDER BY path))::VARCHAR AS record
        FROM record_leaves
        GROUP BY response_id, record_no
    ) USING (response_id)
    WHERE fault IS NULL
    GROUP BY url, response_id
)
SELECT
    url,
    earliest.response_id AS first_response_id,
    later.response_id,
    len(list_intersect(earliest.records, later.records)) AS n_kept,
    len(later.records) - n_kept AS n_added,
    len(earliest.records) - n_kept AS n_removed
FROM (SELECT DISTINCT ON (url) * FROM answers ORDER BY response_id) AS earliest
JOIN answers AS later USING (url)
WHERE n_added > 0 OR n_removed > 0
