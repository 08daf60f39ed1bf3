SELECT
    run_id,
    count(*) AS n_requests,
    count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
    count(*) FILTER (gap < 1000000) AS n_too_fast,
    min(gap) // 1000 AS min_gap_ms,
    (max(micros) - min(micros)) // 1000 AS span_ms
FROM (
    SELECT *, micros - lag(micros) OVER (PARTITION BY run_id ORDER BY micros) AS gap
    FROM (SELECT DISTINCT *, epoch_us(requested_at) AS micros FROM api_responses)
)
GROUP BY run_id
