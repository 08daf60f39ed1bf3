-- uses: checked_seasons
SELECT
    calendar_date,
    count(*) FILTER (phase = 'pre') AS n_pre,
    count(*) FILTER (phase = 'regular') AS n_regular,
    count(*) FILTER (phase = 'post') AS n_post,
    count(*) FILTER (phase = 'off') AS n_off
FROM (
    SELECT phase, first_day + unnest(range(last_day - first_day + 1))::INT AS calendar_date
    FROM checked_seasons, LATERAL (
        VALUES
            ('pre', pre_start, regular_start - 1),
            ('regular', regular_start, regular_end),
            ('post', regular_end + 1, season_end),
            ('off', off_start, off_end)
    ) AS phases(phase, first_day, last_day)
    WHERE failed_rules = []
)
GROUP BY calendar_date
