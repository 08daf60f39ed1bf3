-- Every raw season with its season and dates converted, and the raw row itself.
SELECT
    raw,
    id AS league_id,
    try_cast(regexp_extract(season, '^[0-9]+$') AS UINTEGER)::BIGINT AS season,
    sport_id,
    num_games AS n_games,
    num_teams AS n_teams,
    divisions_in_use AS has_divisions,
    has_split_season,
    num_wildcard_teams AS n_wildcard_teams,
    pre_season_start_date AS pre_start,
    pre_season_end_date AS pre_end,
    spring_start_date AS spring_start,
    spring_end_date AS spring_end,
    season_start_date AS season_start,
    regular_season_start_date AS regular_start,
    last_date_1st_half AS first_half_end,
    all_star_date AS all_star_game,
    first_date_2nd_half AS second_half_start,
    regular_season_end_date AS regular_end,
    post_season_start_date AS post_start,
    post_season_end_date AS post_end,
    season_end_date AS season_end,
    offseason_start_date AS off_start,
    off_season_end_date AS off_end
FROM (
    SELECT
        raw,
        COLUMNS(lambda name: name NOT LIKE '%date%'),
        try_cast(regexp_extract(COLUMNS('date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
    FROM raw_seasons AS raw
)
