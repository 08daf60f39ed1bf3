SELECT
    dataset,
    to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_requests,
    count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
    count(*) FILTER (status = 429) AS n_throttled,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    avg(elapsed_ms) AS mean_elapsed_ms,
    max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY ALL
