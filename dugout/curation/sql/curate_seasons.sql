-- uses: checked_seasons
SELECT league_id, season, sport_id, failed_rules FROM checked_seasons
