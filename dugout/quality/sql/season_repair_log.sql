-- uses: repaired_calendars
SELECT league_id, season, sport_id, change.*
FROM repaired_calendars, LATERAL (
    VALUES
        ('n_wildcard_teams', 'default', typed.n_wildcard_teams::TEXT, n_wildcard_teams::TEXT),
        ('has_split_season', 'default', typed.has_split_season::TEXT, has_split_season::TEXT),
        ('pre_end', 'fill', typed.pre_end::TEXT, pre_end::TEXT),
        ('off_start', 'fill', typed.off_start::TEXT, off_start::TEXT),
        ('regular_end', 'clamp', typed.regular_end::TEXT, regular_end::TEXT),
        ('first_half_end', 'trim', typed.first_half_end::TEXT, first_half_end::TEXT),
        ('off_end', 'clear', typed.off_end::TEXT, off_end::TEXT)
) AS change(column_name, repair, old_value, new_value)
WHERE old_value IS DISTINCT FROM new_value
