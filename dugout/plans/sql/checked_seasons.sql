-- All columns of the repaired calendars, with the rules that each breaks.
-- uses: repaired_calendars
WITH ranged AS (
    SELECT * REPLACE (
        try_cast(league_id AS UINTEGER)::BIGINT AS league_id,
        try_cast(sport_id AS UINTEGER)::BIGINT AS sport_id,
        try_cast(n_games AS UINTEGER)::BIGINT AS n_games,
        try_cast(n_teams AS UINTEGER)::BIGINT AS n_teams,
        try_cast(n_wildcard_teams AS UINTEGER)::BIGINT AS n_wildcard_teams
    )
    FROM repaired_calendars
),
findings AS (
    SELECT
        * EXCLUDE (typed, raw),
        list_distinct([
            if(raw.id NOTNULL AND league_id ISNULL, 'league_id', NULL),
            if(raw.season NOTNULL AND season ISNULL, 'season', NULL),
            if(raw.sport_id NOTNULL AND sport_id ISNULL, 'sport_id', NULL),
            if(n_games ISNULL, 'n_games', NULL),
            if(n_teams ISNULL, 'n_teams', NULL),
            if(n_wildcard_teams ISNULL, 'n_wildcard_teams', NULL),
            if(raw.pre_season_start_date NOTNULL AND pre_start ISNULL, 'pre_start', NULL),
            if(raw.pre_season_end_date NOTNULL AND typed.pre_end ISNULL, 'pre_end', NULL),
            if(raw.spring_start_date NOTNULL AND spring_start ISNULL, 'spring_start', NULL),
            if(raw.spring_end_date NOTNULL AND spring_end ISNULL, 'spring_end', NULL),
            if(raw.season_start_date NOTNULL AND season_start ISNULL, 'season_start', NULL),
            if(
                raw.regular_season_start_date NOTNULL AND regular_start ISNULL,
                'regular_start', NULL
            ),
            if(raw.last_date_1st_half NOTNULL AND first_half_end ISNULL, 'first_half_end', NULL),
            if(raw.all_star_date NOTNULL AND all_star_game ISNULL, 'all_star_game', NULL),
            if(
                raw.first_date_2nd_half NOTNULL AND second_half_start ISNULL,
                'second_half_start', NULL
            ),
            if(raw.regular_season_end_date NOTNULL AND regular_end ISNULL, 'regular_end', NULL),
            if(raw.post_season_start_date NOTNULL AND post_start ISNULL, 'post_start', NULL),
            if(raw.post_season_end_date NOTNULL AND post_end ISNULL, 'post_end', NULL),
            if(raw.season_end_date NOTNULL AND season_end ISNULL, 'season_end', NULL),
            if(raw.offseason_start_date NOTNULL AND typed.off_start ISNULL, 'off_start', NULL),
            if(raw.off_season_end_date NOTNULL AND typed.off_end ISNULL, 'off_end', NULL)
        ]) AS mistyped,
        list_distinct([
            if(league_id ISNULL, 'league_id', NULL),
            if(season ISNULL, 'season', NULL),
            if(sport_id ISNULL, 'sport_id', NULL),
            if(has_divisions ISNULL, 'has_divisions', NULL),
            if(pre_start ISNULL, 'pre_start', NULL),
            if(pre_end ISNULL, 'pre_end', NULL),
            if(season_start ISNULL, 'season_start', NULL),
            if(regular_start ISNULL, 'regular_start', NULL),
            if(regular_end ISNULL, 'regular_end', NULL),
            if(season_end ISNULL, 'season_end', NULL),
            if(off_start ISNULL, 'off_start', NULL)
        ]) AS lacking,
        list_distinct([
            if(count(*) OVER (PARTITION BY league_id, season, sport_id) > 1, 'primary_key', NULL),
            if(
                pre_start > pre_end OR pre_end > season_start OR season_start >= season_end
                OR season_start > regular_start OR regular_start >= regular_end
                OR regular_end > season_end OR regular_end > off_start OR off_start >= off_end
                OR first_half_end > second_half_start,
                'general_causality', NULL
            )
        ]) AS others
    FROM ranged
)
SELECT
    * EXCLUDE (mistyped, lacking, others),
    list_sort(
        ['type:' || name FOR name IN mistyped]
        || ['null:' || name FOR name IN lacking IF NOT list_contains(mistyped, name)]
        || others
    ) AS failed_rules
FROM findings
