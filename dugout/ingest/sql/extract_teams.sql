-- uses: judged_responses, record_fields
SELECT
    response_id,
    record_no,
    numbers['id'] AS id,
    texts['season'] AS season,
    texts['name'] AS name,
    texts['teamCode'] AS team_code,
    texts['locationName'] AS location_name,
    numbers['league.id'] AS league_id,
    numbers['sport.id'] AS sport_id,
    numbers['division.id'] AS division_id,
    numbers['venue.id'] AS venue_id,
    texts['venue.name'] AS venue_name,
    numbers['springLeague.id'] AS spring_league_id,
    numbers['springVenue.id'] AS spring_venue_id,
    numbers['parentOrgId'] AS parent_org_id,
    texts['firstYearOfPlay'] AS first_year_of_play,
    texts['allStarStatus'] AS all_star_status,
    flags['active'] AS active,
    texts['link'] AS link
FROM record_fields
WHERE response_id IN (
    SELECT min(response_id)
    FROM judged_responses
    WHERE fault IS NULL AND dataset = 'teams'
        AND season BETWEEN 1871 AND 2026 AND sport_id IS NULL AND field_list IS NULL
    GROUP BY url
)
