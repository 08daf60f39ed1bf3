-- Each element of each usable response's list.
-- uses: judged_responses
SELECT
    response_id,
    unnest(range(n_records))::INT AS record_no,
    unnest(json_extract(list, '$[*]')) AS element
FROM judged_responses
WHERE fault IS NULL
