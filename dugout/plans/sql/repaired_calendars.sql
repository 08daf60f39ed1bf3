-- The played calendars after their repairs, each with the typed row from before.
-- uses: typed_calendars
SELECT * REPLACE (
    if(regular_end > season_end, season_end, regular_end) AS regular_end,
    if(first_half_end > second_half_start, second_half_start - 1, first_half_end) AS first_half_end,
    if(off_end < off_start, NULL, off_end) AS off_end
)
FROM (
    SELECT
        typed,
        * REPLACE (
            coalesce(n_wildcard_teams, 0) AS n_wildcard_teams,
            coalesce(has_split_season, false) AS has_split_season,
            coalesce(pre_end, season_start) AS pre_end,
            coalesce(off_start, season_end + 1) AS off_start
        )
    FROM typed_calendars AS typed
    WHERE n_games IS NOT NULL AND n_teams IS NOT NULL
)
