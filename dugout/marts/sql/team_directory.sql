-- uses: team_years
SELECT
    team_id,
    min(season) AS first_season,
    max(season) AS last_season,
    count(DISTINCT season) AS n_seasons,
    count(DISTINCT name) AS n_names,
    count(DISTINCT league_id) AS n_leagues,
    any_value(name ORDER BY season DESC, name) AS team_name,
    any_value(location_name ORDER BY season DESC, location_name) AS location_name,
    any_value(league_id ORDER BY season DESC, league_id) AS league_id
FROM team_years
GROUP BY team_id
