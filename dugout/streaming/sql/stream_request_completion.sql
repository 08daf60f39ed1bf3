-- uses: request_urls
SELECT DISTINCT ON (request_id) request_id, url, response_id, wait // 1000 AS wait_ms
FROM (
    SELECT *, epoch_us(requested_at) - epoch_us(queued_at) AS wait
    FROM request_urls
    JOIN api_responses USING (url)
    WHERE status = 200
)
WHERE wait BETWEEN 0 AND 14 * 24 * 3600 * 1000000::BIGINT
ORDER BY wait, response_id
