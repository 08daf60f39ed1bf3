-- Each planned request as one response, whose body lists the records of all its pages.
-- uses: plan_backfill_requests
SELECT
    row_number() OVER (ORDER BY url) AS response_id,
    dataset,
    endpoint,
    url,
    season,
    sport_id,
    NULL::VARCHAR AS field_list,
    if(bool_and(coalesce(status = 200 AND json_type(list) = 'ARRAY', false)), 200, NULL) AS status,
    json_object(endpoint, flatten(list(json_extract(list, '$[*]'))))::VARCHAR AS body
FROM (
    SELECT
        *,
        if(dataset = 'seasons', 'leagues', dataset) AS endpoint,
        json_extract(try_cast(body AS JSON), '$.' || endpoint) AS list
    FROM plan_backfill_requests
    LEFT JOIN backfill_responses USING (url)
)
GROUP BY dataset, endpoint, url, season, sport_id
