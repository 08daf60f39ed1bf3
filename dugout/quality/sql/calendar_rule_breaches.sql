-- uses: repaired_calendars
WITH versions AS (
    SELECT false AS is_repaired, typed.* EXCLUDE (raw) FROM repaired_calendars
    UNION ALL
    SELECT true, * EXCLUDE (typed, raw) FROM repaired_calendars
),
terms AS (
    SELECT
        sport_id,
        is_repaired,
        unnest(map_entries(MAP {
            'pre_start <= pre_end': pre_start <= pre_end,
            'pre_end <= season_start': pre_end <= season_start,
            'season_start < season_end': season_start < season_end,
            'season_start <= regular_start': season_start <= regular_start,
            'regular_start < regular_end': regular_start < regular_end,
            'regular_end <= season_end': regular_end <= season_end,
            'regular_end <= off_start': regular_end <= off_start,
            'off_start < off_end': off_start < off_end,
            'first_half_end <= second_half_start': first_half_end <= second_half_start
        }), recursive := true)
    FROM versions
)
SELECT
    sport_id,
    key AS term,
    count(*) FILTER (is_repaired) AS n_rows,
    count(*) FILTER (NOT is_repaired AND NOT value) AS n_false_before,
    count(*) FILTER (is_repaired AND NOT value) AS n_false_after,
    count(*) FILTER (is_repaired AND value IS NULL) AS n_unknown_after
FROM terms
GROUP BY ALL
