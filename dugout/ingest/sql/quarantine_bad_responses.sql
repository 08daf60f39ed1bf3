-- uses: judged_responses
SELECT
    response_id,
    dataset,
    url,
    status,
    fault AS reason,
    url IN (SELECT url FROM judged_responses WHERE fault IS NULL) AS recovered
FROM judged_responses
WHERE fault IS NOT NULL
