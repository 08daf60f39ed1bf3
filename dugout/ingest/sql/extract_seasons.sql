-- uses: judged_responses, record_fields
SELECT
    response_id,
    record_no,
    numbers['id'] AS id,
    texts['season'] AS season,
    numbers['sport.id'] AS sport_id,
    numbers['numGames'] AS num_games,
    numbers['numTeams'] AS num_teams,
    numbers['numWildcardTeams'] AS num_wildcard_teams,
    flags['divisionsInUse'] AS divisions_in_use,
    flags['hasSplitSeason'] AS has_split_season,
    texts['seasonDateInfo.preSeasonStartDate'] AS pre_season_start_date,
    texts['seasonDateInfo.preSeasonEndDate'] AS pre_season_end_date,
    texts['seasonDateInfo.seasonStartDate'] AS season_start_date,
    texts['seasonDateInfo.springStartDate'] AS spring_start_date,
    texts['seasonDateInfo.springEndDate'] AS spring_end_date,
    texts['seasonDateInfo.regularSeasonStartDate'] AS regular_season_start_date,
    texts['seasonDateInfo.lastDate1stHalf'] AS last_date_1st_half,
    texts['seasonDateInfo.allStarDate'] AS all_star_date,
    texts['seasonDateInfo.firstDate2ndHalf'] AS first_date_2nd_half,
    texts['seasonDateInfo.regularSeasonEndDate'] AS regular_season_end_date,
    texts['seasonDateInfo.postSeasonStartDate'] AS post_season_start_date,
    texts['seasonDateInfo.postSeasonEndDate'] AS post_season_end_date,
    texts['seasonDateInfo.seasonEndDate'] AS season_end_date,
    texts['seasonDateInfo.offseasonStartDate'] AS offseason_start_date,
    texts['seasonDateInfo.offSeasonEndDate'] AS off_season_end_date
FROM record_fields
WHERE response_id IN (
    SELECT min(response_id)
    FROM judged_responses
    WHERE fault IS NULL AND dataset = 'seasons' AND sport_id IS NULL
    GROUP BY url
)
