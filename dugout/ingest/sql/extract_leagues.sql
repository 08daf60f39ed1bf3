-- uses: judged_responses, record_fields
SELECT
    response_id,
    record_no,
    numbers['id'] AS id,
    texts['name'] AS name,
    texts['abbreviation'] AS abbreviation,
    texts['season'] AS season,
    flags['active'] AS active,
    numbers['sortOrder'] AS sort_order,
    texts['link'] AS link,
    numbers['sport.id'] AS sport_id
FROM record_fields
WHERE response_id IN (
    SELECT min(response_id)
    FROM judged_responses
    WHERE fault IS NULL AND dataset = 'leagues'
    GROUP BY url
)
