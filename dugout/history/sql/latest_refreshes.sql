-- Each key's last fetched refresh.
SELECT
    * REPLACE (coalesce(league_id, -1) AS league_id),
    min(fetched_at) OVER same_key AS first_fetched_at
FROM team_refreshes
WHERE id IS NOT NULL AND season IS NOT NULL
WINDOW same_key AS (PARTITION BY id, season, coalesce(league_id, -1))
QUALIFY row_number() OVER (same_key ORDER BY fetched_at DESC, refresh_id DESC) = 1
