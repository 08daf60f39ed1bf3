-- uses: judged_responses, record_fields
SELECT
    response_id,
    record_no,
    numbers['id'] AS id,
    texts['code'] AS code,
    texts['name'] AS name,
    texts['abbreviation'] AS abbreviation,
    numbers['sortOrder'] AS sort_order,
    texts['link'] AS link
FROM record_fields
WHERE response_id IN (
    SELECT min(response_id)
    FROM judged_responses
    WHERE fault IS NULL
        AND url IN ('/api/v1/sports', '/api/v1/sports?sportId=15', '/api/v1/sports?sportId=5442')
    GROUP BY url
)
