from dugout.quality.suggestions import suggest_location_spellings
from tests.support import collect_sorted_rows, team


def test_suggests_most_frequent_clean_spelling_per_team(spark, data):
    # Synthetic location names with deliberate misspellings.
    locations_by_team = {
        1: ["Élan", "Élan", "ELAN", "E\u0301lan", "Elan Falls", None],
        2: ['"Port Avon"', '"Port Avon"', "Port\xa0Avon ", "PORT AVON", "Port Avon"],
        3: ["élan"],
    }
    teams = [
        team(team_id, location_name=location)
        for team_id, spellings in locations_by_team.items()
        for location in spellings
    ]
    assert collect_sorted_rows(
        suggest_location_spellings(spark, data(raw_teams=teams))
    ) == [
        (1, "ELAN", 1, "Élan", 2),
        (1, "E\u0301lan", 1, "Élan", 2),
        (2, '"Port Avon"', 2, "Port Avon", 1),
        (2, "PORT AVON", 1, "Port Avon", 1),
        (2, "Port\xa0Avon ", 1, "Port Avon", 1),
    ]
