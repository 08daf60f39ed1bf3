-- uses: judged_responses, record_fields
SELECT
    dataset,
    response_id,
    record_no,
    sport_id AS asked_sport_id,
    season AS asked_season,
    numbers['id'] AS id,
    texts['name'] AS name,
    texts['link'] AS link,
    numbers['league.id'] AS league_id
FROM record_fields
JOIN judged_responses USING (response_id)
WHERE response_id IN (
    SELECT min(response_id)
    FROM judged_responses
    WHERE fault IS NULL AND sport_id IS NOT NULL AND (
        dataset = 'divisions' AND season BETWEEN 1963 AND 2026
        OR dataset = 'teams' AND season BETWEEN 1871 AND 2026
    )
    GROUP BY url
)
