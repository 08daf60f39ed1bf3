-- uses: repaired_calendars
SELECT * EXCLUDE (typed, raw) FROM repaired_calendars
