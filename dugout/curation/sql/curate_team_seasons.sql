-- uses: checked_team_rows
SELECT
    * EXCLUDE (is_unaffiliated, row_rules),
    list_sort(
        row_rules
        || if(count(*) OVER (PARTITION BY team_id, season, league_id) > 1, ['primary_key'], [])
    ) AS failed_rules
FROM checked_team_rows
