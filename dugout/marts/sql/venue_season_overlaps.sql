-- uses: typed_calendars
WITH stays AS (
    SELECT
        venue_id,
        t.id AS team_id,
        t.season,
        min(regular_start) AS first_day,
        max(regular_end) AS last_day
    FROM raw_teams AS t
    JOIN typed_calendars AS c ON c.league_id = t.league_id AND c.raw.season = t.season
    WHERE venue_id IS NOT NULL AND t.id IS NOT NULL AND regular_start <= regular_end
    GROUP BY ALL
)
SELECT stay.*, count(*) - 1 AS n_overlaps
FROM stays AS stay
JOIN stays AS other USING (venue_id)
WHERE other.first_day <= stay.last_day AND stay.first_day <= other.last_day
GROUP BY ALL
HAVING count(*) > 1
