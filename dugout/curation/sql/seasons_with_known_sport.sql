-- uses: curate_sports, checked_seasons
SELECT * EXCLUDE (failed_rules)
FROM checked_seasons
WHERE failed_rules = [] AND sport_id IN (SELECT sport_id FROM curate_sports WHERE failed_rules = [])
