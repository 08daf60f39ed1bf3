"""Test each table's cleaning rules against hand-computed expected results."""

import random
from datetime import date

import pytest

from dugout.curation.tables import repair_season_calendars
from dugout.errors import ContractViolationError
from dugout.operators.modes import concat_modes
from dugout.plans.builds import build_leagues, build_checked_table
from dugout.plans.calendars import repair_calendars
from dugout.plans.division_names import count_name_votes
from dugout.sources.tables import read_table, read_tables
from tests.support import (
    make_calendar,
    division,
    make_league,
    collect_sorted_rows,
    team,
)

# Each case is (overrides to a valid 2024 calendar, expected values, expected failed rules).
CALENDAR_CASES = [
    ({}, {"regular_end": date(2024, 9, 29)}, []),
    ({"num_wildcard_teams": None}, {"n_wildcard_teams": 0}, []),
    ({"num_wildcard_teams": -1}, {"n_wildcard_teams": None}, ["type:n_wildcard_teams"]),
    ({"has_split_season": None}, {"has_split_season": False}, []),
    ({"pre_season_end_date": None}, {"pre_end": date(2024, 2, 21)}, []),
    ({"pre_season_end_date": "TBD"}, {"pre_end": date(2024, 2, 21)}, ["type:pre_end"]),
    ({"offseason_start_date": None}, {"off_start": date(2024, 10, 31)}, []),
    ({"offseason_start_date": "2024-10-01"}, {"off_start": date(2024, 10, 1)}, []),
    (
        {"regular_season_end_date": "2024-11-15"},
        {"regular_end": date(2024, 10, 30)},
        [],
    ),
    ({"regular_season_end_date": None}, {"regular_end": None}, ["null:regular_end"]),
    ({"last_date_1st_half": "2024-07-25"}, {"first_half_end": date(2024, 7, 18)}, []),
    ({"last_date_1st_half": "2024-07-19"}, {"first_half_end": date(2024, 7, 19)}, []),
    ({"first_date_2nd_half": None}, {"first_half_end": date(2024, 7, 14)}, []),
    ({"off_season_end_date": "2024-01-15"}, {"off_end": None}, []),
    (
        {"offseason_start_date": None, "off_season_end_date": "2024-10-30"},
        {"off_end": None},
        [],
    ),
    (
        {"off_season_end_date": "2024-11-02"},
        {"off_end": date(2024, 11, 2)},
        ["general_causality"],
    ),
    ({"regular_season_start_date": "2024-09-29"}, {}, ["general_causality"]),
    (
        {"pre_season_end_date": "2024-03-01", "first_date_2nd_half": None},
        {},
        ["general_causality"],
    ),
    ({"pre_season_start_date": "2024-03-01"}, {}, ["general_causality"]),
]


def test_calendars_are_imputed_and_repaired_before_validation(spark, data):
    seasons = [
        make_calendar(n, **overrides)
        for n, (overrides, _, _) in enumerate(CALENDAR_CASES)
    ]
    unplayed_seasons = [
        make_calendar(98, num_games=None),
        make_calendar(99, num_teams=None),
    ]
    checked_df = build_checked_table(
        spark, data(raw_seasons=seasons + unplayed_seasons), "seasons"
    )
    results = checked_df.orderBy("league_id").collect()
    for row, (overrides, expected, rules) in zip(results, CALENDAR_CASES, strict=True):
        assert ({name: row[name] for name in expected}, row.failed_rules) == (
            expected,
            rules,
        ), overrides


def test_calendar_repair_is_idempotent(spark, messy_dir):
    repaired_df = repair_season_calendars(spark, messy_dir)
    assert collect_sorted_rows(repair_calendars(repaired_df)) == collect_sorted_rows(
        repaired_df
    )


def test_strict_repair_raises_only_on_malformed_date(spark, data):
    inconsistent_seasons = [
        make_calendar(1, season="x", season_end_date=None),
        make_calendar(1, num_games=-5),
    ]
    assert (
        repair_season_calendars(
            spark, data(raw_seasons=inconsistent_seasons), strict=True
        ).count()
        == 2
    )
    invalid_date_dir = data(raw_seasons=[make_calendar(1, all_star_date="2024-02-30")])
    with pytest.raises(ContractViolationError, match="type:all_star_game"):
        repair_season_calendars(spark, invalid_date_dir, strict=True)


def test_duplicate_abbreviation_is_suffixed_except_for_current_league(spark, data):
    leagues = [
        make_league(10, abbreviation="NL"),
        make_league(11, abbreviation="NL", season="1950"),
        make_league(12, abbreviation="CL", season="1960", sort_order=3),
        make_league(13, name="Copa CONCEBE", sort_order=3),
    ]
    raw_df = read_table(spark, data(raw_leagues=leagues), "raw_leagues")
    assert collect_sorted_rows(
        build_leagues(raw_df), "league_id", "league_abbr", "sort_order", "failed_rules"
    ) == [
        (10, "NL", 100, []),
        (11, "NL (1950)", 110, []),
        (12, "CL", 3, []),
        (13, "L13", 4, []),
    ]
    leagues_1950_df = build_leagues(raw_df, current_season=1950)
    assert collect_sorted_rows(leagues_1950_df, "league_id", "league_abbr")[:2] == [
        (10, "NL (2026)"),
        (11, "NL"),
    ]


def test_division_name_concatenates_modes_with_null_as_candidate(spark, data):
    names = {
        (200, 10): ["East", "East", "Eastern"],
        (201, 10): ["West", "Pacific"],
        (202, 10): [None, None, "Central"],
        (203, 99): [None, None, "North"],
        (204, 99): [None, "South"],
    }
    snapshots = [
        division(division_id, 2000 + n, league_id=league_id, name=name)
        for (division_id, league_id), yearly_names in names.items()
        for n, name in enumerate(yearly_names)
    ]
    data_dir = data(raw_divisions=snapshots, raw_leagues=[make_league(10)])
    assert collect_sorted_rows(
        build_checked_table(spark, data_dir, "divisions"),
        "division_id",
        "division_name",
    ) == [
        (200, "East"),
        (201, "Pacific | West"),
        (202, "League 10(202)"),
        (203, ""),
        (204, "South"),
    ]


def test_pruning_fallback_names_preserves_modes(spark, data):
    rng = random.Random(0)
    league_names = ["A", "A", "A", "B", "B", "C", "D", None]
    leagues = [
        make_league(rng.randrange(12), name=rng.choice(league_names)) for _ in range(50)
    ]
    snapshots = [
        division(n, league_id=(n + rng.randrange(3)) % 14, name=name)
        for n in range(600)
        for name in rng.choices([None] * 6 + ["East", f"C({n})"], k=rng.randint(1, 8))
    ]
    data_dir = data(raw_divisions=snapshots, raw_leagues=leagues)
    raw_tables = read_tables(spark, data_dir, ["raw_divisions", "raw_leagues"])
    full_df = count_name_votes(**raw_tables)
    pruned_df = count_name_votes(**raw_tables, contenders_only=True)
    assert collect_sorted_rows(
        concat_modes(pruned_df, "id", "name")
    ) == collect_sorted_rows(concat_modes(full_df, "id", "name"))


def test_pruning_avoids_join_fanout_for_league_with_many_names(spark, data):
    leagues = [make_league(10, name=f"Name {n}") for n in [0, *range(300)]]
    snapshots = [division(n, name=None) for n in range(300)] + [
        division(n) for n in range(100)
    ]
    data_dir = data(raw_divisions=snapshots, raw_leagues=leagues)
    raw_tables = read_tables(spark, data_dir, ["raw_divisions", "raw_leagues"])
    assert count_name_votes(**raw_tables, contenders_only=True).count() == 300


def test_only_null_locations_are_imputed_with_team_mode(spark, data):
    locations = {
        1: ["Avon", "Avon", "Brill", None],
        2: [None, None],
        3: ["Dale", "Cray", None],
    }
    snapshots = [
        team(team_id, 2000 + n, location_name=location, league_id=None)
        for team_id, yearly_locations in locations.items()
        for n, location in enumerate(yearly_locations)
    ]
    team_seasons_df = build_checked_table(
        spark, data(raw_teams=snapshots), "team_seasons"
    )
    imputed = [
        location
        for _, _, location in collect_sorted_rows(
            team_seasons_df, "team_id", "season", "location_name"
        )
    ]
    assert imputed == [
        "Avon",
        "Avon",
        "Brill",
        "Avon",
        None,
        None,
        "Dale",
        "Cray",
        "Cray",
    ]
    assert collect_sorted_rows(
        team_seasons_df.select("league_id", "failed_rules").distinct()
    ) == [(-1, [])]


def test_conflicting_team_snapshots_violate_primary_key(spark, data):
    snapshots = [
        team(1, 2000),
        team(1, 2001, active=False),
        team(2, 2000),
        team(2, 2001),
    ]
    teams_df = build_checked_table(spark, data(raw_teams=snapshots), "teams")
    conflicting_row = (1, ["primary_key", "unique:team_link"])
    assert collect_sorted_rows(teams_df, "team_id", "failed_rules") == [
        conflicting_row,
        conflicting_row,
        (2, []),
    ]
