-- uses: backfill_answers as api_responses, record_fields
SELECT
    dataset,
    asked.season AS asked_season,
    numbers['id'] AS id,
    texts['season'] AS season,
    count(*) FILTER (sport_id IS NULL) AS n_together,
    count(sport_id) AS n_apart,
    list_sort(list_distinct(list(sport_id))) AS sport_ids,
    any_value(n_failed) AS n_failed
FROM (
    SELECT *, count(*) FILTER (status IS NULL) OVER (PARTITION BY dataset, season) AS n_failed
    FROM api_responses
    WHERE dataset IN ('divisions', 'seasons', 'teams')
) AS asked
JOIN record_fields USING (response_id)
WHERE numbers['id'] IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING n_together <> n_apart
