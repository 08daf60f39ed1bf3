-- uses: judged_responses, record_fields
SELECT
    response_id,
    record_no,
    numbers['id'] AS id,
    texts['name'] AS name,
    texts['season'] AS season,
    numbers['league.id'] AS league_id,
    numbers['sport.id'] AS sport_id,
    flags['active'] AS active,
    texts['link'] AS link
FROM record_fields
WHERE response_id IN (
    SELECT min(response_id)
    FROM judged_responses
    WHERE fault IS NULL AND dataset = 'divisions'
        AND season BETWEEN 1963 AND 2026 AND sport_id IS NULL
    GROUP BY url
)
