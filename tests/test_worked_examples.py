"""Test mart and audit jobs on small inputs against results derived by hand from their requirements."""

from datetime import date

import pytest

from dugout.jobs import JOBS
from tests.support import (
    make_calendar,
    division,
    make_league,
    make_refresh,
    make_response,
    collect_sorted_rows,
    make_sport,
    team,
)

OPENING = date(2024, 3, 28)
CLOSING = date(2024, 9, 29)


def example(job, expected, where="true", **tables):
    return pytest.param(job, tables, where, expected, id=job)


MARTS = [
    example(
        "venue_directory",
        raw_teams=[
            team(1, 2020, venue_id=5, venue_name="Old Park"),
            team(1, 2022, venue_id=5, venue_name="New Park", location_name="Brill"),
            team(2, 999, venue_id=5, venue_name="Old Park", location_name=None),
            team(3, 999, venue_id=6),
            team(4, venue_id=-7),
            team(5),
        ],
        expected=[
            (5, "Old Park", "Avon", 2020, 2022, 2),
            (6, None, "Avon", None, None, 1),
        ],
    ),
    example(
        "venue_season_overlaps",
        raw_seasons=[
            make_calendar(10),
            make_calendar(11, regular_season_start_date="2024-09-29"),
            make_calendar(10, 2025),
        ],
        raw_teams=[
            team(1, venue_id=5),
            team(2, league_id=11, venue_id=5),
            team(1, 2025, venue_id=5),
            team(3, venue_id=6),
        ],
        expected=[
            (5, 1, "2024", OPENING, CLOSING, 1),
            (5, 2, "2024", CLOSING, CLOSING, 1),
        ],
    ),
    example(
        "league_size_reconciliation",
        raw_seasons=[
            make_calendar(10, num_teams=2),
            make_calendar(11),
            make_calendar(12, num_teams=None),
        ],
        raw_teams=[team(1), team(1), team(2), team(3, league_id=13)],
        expected=[
            (10, 2024, 2, 2, "match"),
            (11, 2024, 4, 0, "too_few"),
            (12, 2024, None, 0, "undeclared"),
            (13, 2024, None, 1, "no_calendar"),
        ],
    ),
    example(
        "division_membership_check",
        raw_divisions=[division(100)],
        raw_teams=[
            team(1, division_id=100),
            team(2, division_id=999),
            team(3, 2020, division_id=100),
            team(4, league_id=None, division_id=100),
        ],
        expected=[
            (2, 2024, 10, 999, "unknown_division", None),
            (3, 2020, 10, 100, "not_that_season", None),
            (4, 2024, -1, 100, "other_league", 10),
        ],
    ),
    example(
        "league_turnover",
        raw_teams=[team(n) for n in (1, 2, 3, 4)]
        + [team(1, 2023), team(2, 2023, league_id=11), team(3, 2020), team(4, 2025)],
        where="season = 2024",
        expected=[(10, 2024, 4, 1, 1, 1, 1, 3)],
    ),
    example(
        "farm_systems",
        raw_teams=[
            team(1, parent_org_id=1),
            team(2, 2023, parent_org_id=1),
            team(2, parent_org_id=1),
            team(3, sport_id=2, parent_org_id=1),
        ],
        expected=[(1, 2023, None, 1, 1, 1), (1, 2024, "Team 1", 2, 2, 1)],
    ),
    example(
        "affiliation_roots",
        raw_teams=[
            team(n, parent_org_id=parent_id)
            for n, parent_id in enumerate([None, 0, 1, 99, 4, 4])
        ],
        expected=[(n, 2024, "root", 0, n) for n in (0, 1, 2)]
        + [(3, 2024, "dangling", 99, 1)]
        + [(n, 2024, "ring", None, None) for n in (4, 5)],
    ),
    example(
        "franchise_lineages",
        raw_teams=[
            team(7, 2020, venue_id=5),
            team(3, 2021, venue_id=5),
            team(1, 2023, venue_id=5),
        ],
        expected=[(1, 1, 1, 2023, 2023), (3, 3, 2, 2020, 2021), (7, 3, 2, 2020, 2021)],
    ),
    example(
        "daily_season_phases",
        raw_seasons=[
            make_calendar(10),
            make_calendar(11, offseason_start_date="2024-09-30"),
        ],
        where="right(string(calendar_date), 5) IN ('03-27', '09-29', '09-30', '10-31')",
        expected=[
            (date(2024, 3, 27), 2, 0, 0, 0),
            (CLOSING, 0, 2, 0, 0),
            (date(2024, 9, 30), 0, 0, 2, 1),
            (date(2024, 10, 31), 0, 0, 0, 1),
        ],
    ),
    example(
        "sport_decade_totals",
        raw_teams=[
            team(1, 2019, venue_id=5),
            team(1, 2020),
            team(2, 2020, league_id=None),
        ],
        expected=[
            ("all", None, None, 3, 2, 1, 1, 1),
            ("decade", None, 2010, 1, 1, 1, 1, 0),
            ("decade", None, 2020, 2, 2, 1, 0, 1),
            ("sport", 1, None, 3, 2, 1, 1, 1),
            ("sport_decade", 1, 2010, 1, 1, 1, 1, 0),
            ("sport_decade", 1, 2020, 2, 2, 1, 0, 1),
        ],
    ),
    example(
        "team_directory",
        raw_teams=[
            team(1, 2020),
            team(1, name="Later", location_name=None, league_id=11),
        ],
        expected=[(1, 2020, 2024, 2, 2, 2, "Later", "Avon", 11)],
    ),
    example(
        "team_season_wide",
        raw_sports=[make_sport(1)],
        raw_leagues=[make_league(10)],
        raw_seasons=[make_calendar(10)],
        raw_divisions=[division(100)],
        raw_teams=[team(1, league_id=None), team(2, division_id=100, parent_org_id=1)],
        expected=[
            (1, 2024, -1, "Team 1", "Avon", "Sport 1", *[None] * 7),
            (
                2,
                2024,
                10,
                "Team 2",
                "Avon",
                "Sport 1",
                "League 10",
                "L10",
                "Division 100",
            )
            + (162, OPENING, CLOSING, "Team 1"),
        ],
    ),
    example(
        "team_history_intervals",
        raw_teams=[
            team(1, 2020),
            team(1, 2021),
            team(1, 2023),
            team(1, 2024, venue_id=5),
        ],
        expected=[
            (1, 1, 2020, 2021, "Team 1", 10, None, None, False),
            (1, 2, 2023, 2023, "Team 1", 10, None, None, False),
            (1, 3, 2024, 2024, "Team 1", 10, 5, None, True),
        ],
    ),
]

AUDITS = [
    example(
        "season_coverage_gaps",
        raw_seasons=[make_calendar(10, 2020), make_calendar(10, 2021)],
        raw_teams=[team(1, 2019), team(1, 2020), team(1, 2024)],
        expected=[("team", 1, 2021, 2023, 2)],
    ),
    example(
        "plan_refetch_requests",
        raw_seasons=[make_calendar(n, year) for n in (10, 11) for year in (2020, 2022)],
        raw_divisions=[division(100, 1961), division(100, 1964)],
        raw_teams=[team(1, 2026), team(1, 2028)],
        expected=[
            ("divisions", "/api/v1/divisions?season=1963", 1963, 1),
            ("divisions", None, 1962, 1),
            ("seasons", "/api/v1/leagues?hydrate=schedule&seasons=2021", 2021, 2),
            ("teams", None, 2027, 1),
        ],
    ),
    example(
        "conflicting_answers",
        api_responses=[
            make_response(1, "teams", status=500),
            make_response(2, "teams", [{"id": 1}, {"id": 2}]),
            make_response(3, "teams", [{"id": 2, "name": None}, {"id": 1}]),
            make_response(4, "teams", [{"id": 1}, {"id": 3}, {"id": 4}]),
        ],
        expected=[("/api/v1/teams", 2, 4, 1, 2, 1)],
    ),
    example(
        "suggest_league_sports",
        raw_leagues=[
            make_league(10),
            make_league(11, sport_id=2),
            make_league(12, sport_id=1),
            make_league(13),
        ],
        raw_seasons=[
            make_calendar(10, sport_id=3),
            make_calendar(11),
            make_calendar(12),
        ],
        raw_teams=[team(1, sport_id=3), team(2)],
        expected=[
            (10, None, 3, 2, 3, "suggested"),
            (11, 2, 1, 1, 1, "contradicted"),
            (12, 1, 1, 1, 1, "confirmed"),
            (13, None, None, 0, 0, "no_evidence"),
        ],
    ),
    example(
        "cast_failures",
        raw_seasons=[make_calendar(10, all_star_date="2024-02-30")],
        raw_teams=[team(1, " 2019", league_id=-5), team(2, " 2019", venue_id=-5)],
        expected=[
            ("raw_seasons", "all_star_date", "2024-02-30", "not_a_date", 1),
            ("raw_teams", "season", " 2019", "not_a_number", 2),
            ("raw_teams", "venue_id", "-5", "out_of_range", 1),
        ],
    ),
    example(
        "duplicate_keys",
        raw_sports=[make_sport(1), make_sport(1), make_sport(2)],
        raw_teams=[team(1), team(1, name="Other"), team(1, league_id=11)],
        expected=[
            ("raw_sports", 1, None, None, 2, 1),
            ("raw_teams", 1, "2024", 10, 2, 2),
        ],
    ),
    example(
        "unique_value_collisions",
        raw_leagues=[
            make_league(10),
            make_league(11, abbreviation="L10"),
            make_league(12, abbreviation="L10", season="1999"),
        ],
        expected=[("leagues", "league_abbr", "L10", 2, 2, 10, 11)],
    ),
    example(
        "validation_report",
        raw_sports=[
            make_sport(1),
            make_sport(2, name=None),
            make_sport(3, name=None, code="long"),
        ],
        raw_leagues=[make_league(10), make_league(11, link="nowhere")],
        expected=[
            ("leagues", "pattern:league_link", 1, 1, 2),
            ("sports", "length:sport_code", 1, 0, 3),
            ("sports", "null:sport_name", 2, 0, 3),
            ("sports", "unique:sport_name", 2, 0, 3),
        ],
    ),
    example(
        "calendar_rule_breaches",
        raw_seasons=[
            make_calendar(1, season_end_date="2024-09-01"),
            make_calendar(2, season_end_date=None),
        ],
        where="term = 'regular_end <= season_end'",
        expected=[(1, "regular_end <= season_end", 2, 1, 0, 1)],
    ),
    example(
        "season_repair_log",
        raw_seasons=[
            make_calendar(10, season_end_date="2024-09-01", offseason_start_date=None),
            make_calendar(11, num_wildcard_teams=None),
        ],
        expected=[
            (10, 2024, 1, "off_start", "fill", None, "2024-09-02"),
            (10, 2024, 1, "regular_end", "clamp", "2024-09-29", "2024-09-01"),
            (11, 2024, 1, "n_wildcard_teams", "default", None, "0"),
        ],
    ),
    example(
        "dropped_seasons",
        raw_seasons=[
            make_calendar(10, num_games=None),
            make_calendar(11, num_teams=None),
            make_calendar(11),
        ],
        raw_teams=[team(1), team(2), team(3, league_id=11)],
        expected=[(10, "2024", 1, 1, 0, 0, 2), (11, "2024", 1, 0, 1, 1, 0)],
    ),
    example(
        "link_audit",
        raw_teams=[
            team(1),
            team(2, link=None),
            team(3, link="x"),
            team(4, link="/api/v1.1/a/4?b"),
        ],
        expected=[
            ("teams", 2, None, "missing", None, None, 1),
            ("teams", 3, "x", "no_match", None, None, 1),
            ("teams", 4, "/api/v1.1/a/4?b", "wrong_target", "1.1", "/a/4", 1),
        ],
    ),
    example(
        "raw_column_profile",
        raw_sports=[
            make_sport(n, name=name) for n, name in enumerate(["éé", "éé", "abc", None])
        ],
        where="table_name = 'raw_sports' AND column_name IN ('id', 'name')",
        expected=[
            ("raw_sports", "id", 4, 0, 4, 0, None),
            ("raw_sports", "name", 4, 1, 2, 1, 4),
        ],
    ),
    example(
        "team_reference_violations",
        raw_sports=[make_sport(1)],
        raw_teams=[team(1), team(1, 2023), team(2, league_id=-1, parent_org_id=9)],
        expected=[("league_id", 10, 2, 1), ("parent_org_id", 9, 1, 1)],
    ),
    example(
        "division_name_votes",
        raw_leagues=[make_league(10)],
        raw_divisions=[
            division(7),
            division(7, 2023, name=None),
            division(7, 2022, name=None),
        ],
        expected=[(7, "Division 7", 1, 0, False), (7, "League 10(7)", 2, 2, True)],
    ),
    example(
        "team_home_locations",
        raw_teams=[
            team(1, location_name=location) for location in ("Brill", "Avon", None)
        ]
        + [team(2, location_name=None)],
        expected=[(1, "Avon", 1, 2, 2, 1), (2, None, 0, 0, 0, 1)],
    ),
    example(
        "snapshot_conflicts",
        raw_teams=[
            team(1, 2020),
            team(1, 2021),
            team(1, "soon", active=None),
            team(2),
            team(2),
        ],
        expected=[
            ("team", 1, "active", "true", 2, 2020, 2021),
            ("team", 1, "active", None, 1, None, None),
        ],
    ),
    example(
        "refresh_change_feed",
        raw_teams=[team(1)],
        team_refreshes=[
            make_refresh(1, 9, team(1, name="Latest")),
            make_refresh(2, 5, team(1, venue_id=5)),
            make_refresh(3, 5, team(2)),
        ],
        expected=[(1, "2024", 10, "name", 1, "Team 1", "Latest")],
    ),
    example(
        "infer_response_schema",
        api_responses=[
            make_response(1, "teams", [{"a": 1, "b": {"c": ""}}, {"a": 1.5, "d": None}])
        ]
        * 2,
        expected=[
            ("teams", "a", 2, 2, ["decimal", "integer"], "decimal"),
            ("teams", "b.c", 2, 1, ["string"], "string"),
        ],
    ),
    example(
        "response_schema_drift",
        api_responses=[
            make_response(year, "teams", records, {"season": year})
            for year, records in [
                (2000, [{"a": 1, "b": 1}]),
                (2001, []),
                (2002, [{"a": 1, "c": 1}]),
            ]
        ],
        expected=[
            ("teams", 2002, "b", 2000, "vanished", 1),
            ("teams", 2002, "c", 2000, "appeared", 1),
        ],
    ),
    example(
        "request_pacing_audit",
        api_responses=[
            make_response(1, "teams"),
            make_response(2, "teams", status=429),
            make_response(2, "teams") | {"response_id": 3},
            make_response(9, "teams", run_id=2),
        ],
        expected=[(1, 3, 1, 1, 0, 1000), (2, 1, 0, 0, None, 0)],
    ),
]


@pytest.mark.parametrize("job, tables, where, expected", MARTS + AUDITS)
def test_job_returns_expected_rows(spark, data, job, tables, where, expected):
    assert (
        collect_sorted_rows(JOBS[job](spark, data(**tables)).filter(where)) == expected
    )
