-- uses: backfill_answers as api_responses, etl_cold_run, table_names
SELECT table_name, n_requests, n_failed, etl_cold_run.* EXCLUDE (table_name)
FROM etl_cold_run
JOIN table_names USING (table_name)
JOIN (
    SELECT dataset, count(*) AS n_requests, count(*) FILTER (status IS NULL) AS n_failed
    FROM api_responses
    WHERE sport_id IS NULL OR dataset = 'sports'
    GROUP BY dataset
) USING (dataset)
