-- uses: judged_responses, record_leaves
SELECT
    dataset,
    response_id,
    record_no,
    path,
    kind,
    if(kind IN ('decimal', 'list'), NULL, value) AS value
FROM record_leaves
JOIN judged_responses USING (response_id)
