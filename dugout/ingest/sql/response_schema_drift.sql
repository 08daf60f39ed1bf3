-- uses: judged_responses, list_elements, record_leaves
WITH yearly AS (
    SELECT response_id, dataset, season
    FROM judged_responses
    WHERE season IS NOT NULL AND field_list IS NULL
),
steps AS (
    SELECT dataset, season, lag(season) OVER (PARTITION BY dataset ORDER BY season) AS previous
    FROM yearly
    JOIN list_elements USING (response_id)
    WHERE json_type(element) = 'OBJECT'
    GROUP BY dataset, season
),
found AS (
    SELECT dataset, season, path, count(*) AS n_present
    FROM yearly
    JOIN record_leaves USING (response_id)
    GROUP BY ALL
)
SELECT
    steps.dataset,
    steps.season,
    path,
    previous AS previous_season,
    if(found.season = steps.season, 'appeared', 'vanished') AS drift,
    n_present
FROM steps
JOIN found ON found.dataset = steps.dataset AND found.season IN (steps.season, previous)
WHERE previous IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY steps.dataset, steps.season, path) = 1
