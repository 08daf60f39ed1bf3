-- uses: request_urls, judged_responses
SELECT
    url,
    request_id,
    n_requests,
    status,
    strlen(body) AS body_bytes,
    CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status <> 200 THEN 'bad_status'
        WHEN fault IS NOT NULL THEN 'bad_body'
        ELSE 'ok'
    END AS outcome,
    n_records
FROM (
    SELECT url, min(request_id) AS request_id, count(*) AS n_requests FROM request_urls GROUP BY url
)
LEFT JOIN (
    SELECT * FROM judged_responses QUALIFY response_id = min(response_id) OVER (PARTITION BY url)
) USING (url)
