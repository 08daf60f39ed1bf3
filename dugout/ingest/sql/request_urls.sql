-- Each queued request with its canonical url.
SELECT request_id, queued_at, concat('/api/v1/', endpoint, '?' || query) AS url
FROM api_requests
LEFT JOIN (
    SELECT request_id, string_agg(p.name || '=' || p.value, '&' ORDER BY p.name, p.value) AS query
    FROM (SELECT request_id, unnest(params) AS p FROM api_requests)
    GROUP BY request_id
) USING (request_id)
