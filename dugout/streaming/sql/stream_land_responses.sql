-- uses: judged_responses, record_fields
SELECT
    url,
    dataset,
    response_id,
    n_records,
    count(DISTINCT numbers['id']) AS n_ids,
    min(numbers['id']) AS min_id,
    max(numbers['id']) AS max_id
FROM judged_responses
LEFT JOIN record_fields USING (response_id)
WHERE response_id IN (
    SELECT min(response_id) FROM judged_responses WHERE fault IS NULL GROUP BY url
)
GROUP BY ALL
