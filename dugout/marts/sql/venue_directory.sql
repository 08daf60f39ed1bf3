SELECT
    venue_id,
    any_value(venue_name ORDER BY name_votes DESC, venue_name) AS venue_name,
    any_value(location_name ORDER BY location_votes DESC, location_name) AS location_name,
    min(year) AS first_season,
    max(year) AS last_season,
    count(DISTINCT id) AS n_teams
FROM (
    SELECT
        *,
        try_cast(regexp_extract(season, '^[0-9]{4}$') AS INT) AS year,
        count(*) OVER (PARTITION BY venue_id, venue_name) AS name_votes,
        count(*) OVER (PARTITION BY venue_id, location_name) AS location_votes
    FROM raw_teams
    WHERE venue_id BETWEEN 0 AND 4294967295
)
GROUP BY venue_id
