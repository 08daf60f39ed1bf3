"""Test the plan-driven ingestion jobs: live run, season rollover, reconciliation and gap filling."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dugout.curation.live import etl_live_run, etl_season_rollover
from dugout.curation.pipeline import etl_warm_run
from dugout.errors import FailedRequestsError
from dugout.ingest.backfill import (
    land_backfill,
    reconcile_sport_backfill,
    load_backfill_replay_service,
)
from dugout.ingest.gaps import fill_coverage_gaps
from dugout.ingest.scope import Scope
from dugout.plans.builds import TABLES
from tests.fake_service import FakeService
from tests.support import (
    to_json_record,
    make_calendar,
    division,
    fingerprint_folder,
    make_league,
    collect_sorted_rows,
    make_sport,
    team,
)

SEASONS_URL = "leagues?hydrate=schedule&seasons="


def listings(records_by_url):
    """Map each API URL to its raw rows, converted to nested JSON records."""

    def get_dataset(url):
        return "seasons" if url.startswith(SEASONS_URL) else url.partition("?")[0]

    return {
        f"/api/v1/{url}": [
            to_json_record(get_dataset(url), record) for record in records
        ]
        for url, records in records_by_url.items()
    }


def pages(*page_specs):
    """Build one response page per (url, records) pair; records of None produce an HTTP 500."""
    responses = []
    for url, records in page_specs:
        [(api_url, json_records)] = listings({url: records or []}).items()
        body = json.dumps({url.partition("?")[0]: json_records})
        status = 500 if records is None else 200
        responses.append(
            {
                "response_id": len(responses),
                "url": api_url,
                "status": status,
                "body": body,
            }
        )
    return responses


def read_published_rows(out_dir, subdir="curated"):
    tables = {
        name: pq.read_table(Path(out_dir, subdir, name)).to_pylist() for name in TABLES
    }
    return {(name, str(row)) for name, rows in tables.items() for row in rows}


def read_landed_ids(out_dir):
    return sorted(pq.read_table(Path(out_dir, "raw_teams.parquet"))["id"].to_pylist())


def test_backfill_lands_only_complete_responses_and_does_not_refetch_them(
    spark, data, out
):
    scope = Scope([], [], [2023, 2024], extra_sport_ids=[])

    def run_backfill(*page_specs, strict=False):
        responses = pages(("sports", []), ("leagues", []), *page_specs)
        service = load_backfill_replay_service(
            spark, data(backfill_responses=responses)
        )
        land_backfill(spark, service, out, scope, strict)

    complete_pages = [
        ("teams?season=2023", [team(1)]),
        ("teams?season=2023", [team(2), team(2)]),
    ]
    partial_pages = [("teams?season=2024", [team(3)]), ("teams?season=2024", None)]
    with pytest.raises(FailedRequestsError, match="season=2024"):
        run_backfill(*complete_pages, *partial_pages, strict=True)
    assert not Path(out, "raw_teams.parquet").exists()
    run_backfill(*partial_pages)
    assert read_landed_ids(out) == [1, 2, 2]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/unanswered/teams")) == [
        ("/api/v1/teams?season=2024",)
    ]

    sports_fingerprint = fingerprint_folder(f"{out}/raw_sports.parquet")
    run_backfill(
        ("teams?season=2023", [team(9)]),
        partial_pages[0],
        ("teams?season=2024", [team(4)]),
    )
    assert read_landed_ids(out) == [1, 2, 2, 3, 4]
    assert fingerprint_folder(f"{out}/raw_sports.parquet") == sports_fingerprint


def test_rollover_fetches_incrementally_and_reports_changes(spark, tmp_path, out):
    new_league = make_league(11, abbreviation="L10", season="2027")
    records_by_url = {
        "sports": [make_sport(1)],
        "leagues": [make_league(10)],
        "leagues?season=2027": [make_league(10), new_league],
        f"{SEASONS_URL}2026": [make_calendar(10, 2026)],
        f"{SEASONS_URL}2027,2026": [
            make_calendar(10, 2026, all_star_date="2026-07-15", num_games=9)
        ],
        "divisions?season=2026": [division(100, 2026)],
        "divisions?season=2027": [division(100, 2027)],
        "teams?season=2026": [team(1, 2026)],
        "teams?season=2027": [team(1, 2027, league_id=11, active=False)],
    }
    service = FakeService(tmp_path / "calls", listings(records_by_url))
    scope = Scope([2026], [2026], [2026], extra_sport_ids=[])
    expected = [
        ("division_seasons", 100, 2027, None, "insert", None, None, None),
        ("leagues", 10, None, None, "update", "league_abbr", "L10", "L10 (2026)"),
        ("leagues", 11, None, None, "insert", None, None, None),
        ("seasons", 10, 2026, 1, "update", "all_star_game", None, "2026-07-15"),
        ("seasons", 10, 2026, 1, "update", "n_games", "162", "9"),
        ("team_seasons", 1, 2027, 11, "insert", None, None, None),
        ("teams", 1, None, None, "delete", None, None, None),
    ]
    for _ in range(2):
        changes_df = etl_season_rollover(
            spark, out_dir=out, service=service.live(), scope=scope
        )
        assert collect_sorted_rows(changes_df) == expected
        assert sorted(service.calls) == sorted(service.listings)

    full_load_dir = str(tmp_path / "fresh")
    etl_live_run(
        spark, out_dir=full_load_dir, service=service.live(), scope=scope.moved_on()
    )
    assert all(
        read_published_rows(out, subdir) == read_published_rows(full_load_dir, subdir)
        for subdir in ("curated", "rejected")
    )


def test_advancing_scope_extends_year_ranges_and_preserves_sports_params():
    scope = Scope(sports_params={"activeStatus": "B"}).moved_on()
    assert scope.requests("sports")[0] == {"activeStatus": "B"}
    assert scope.requests("leagues") == [{"season": "2027"}]
    assert scope.requests("seasons")[0]["seasons"].startswith("2027,2026,")
    assert [len(scope.requests(name)) for name in ("divisions", "teams")] == [65, 157]


def test_reconciliation_reports_mismatches_between_season_and_sport_requests(
    spark, data, out
):
    responses = pages(
        ("teams?season=2024", [team(1), team(2), team(None)]),
        ("teams?season=2024", [team(3)]),
        ("teams?season=2024&sportId=1", [team(1), team(3), team(4)]),
        ("teams?season=2024&sportId=2", [team(3)]),
        ("teams?season=2024&sportId=3", [team(2)]),
        ("teams?season=2024&sportId=3", None),
    )
    data_dir = data(
        raw_sports=[make_sport(1), make_sport(2), make_sport(3)],
        backfill_responses=responses,
    )
    assert collect_sorted_rows(
        reconcile_sport_backfill(spark, data_dir, out, scope=Scope([], [], [2024]))
    ) == [
        ("teams", 2024, 2, "2024", 1, 0, [], 1),
        ("teams", 2024, 3, "2024", 1, 2, [1, 2], 1),
        ("teams", 2024, 4, "2024", 0, 1, [1], 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/unanswered/backfill"), "asked_sport_id"
    ) == [(3,)]


def test_gap_fill_adds_missing_rows_and_preserves_existing_rows(spark, tmp_path, out):
    years = [2022, 2021, 2020]
    builders = {"divisions": division, "teams": team}

    def get_ids(year):
        return [10] if year == 2021 else [10, 11, 12]

    records_by_url = {
        "sports": [make_sport(1)],
        "leagues": [make_league(n) for n in get_ids(2020)],
    }
    records_by_url[f"{SEASONS_URL}2022,2021,2020"] = [
        make_calendar(n, y) for y in years for n in get_ids(y)
    ]
    for dataset, build in builders.items():
        records_by_url |= {
            f"{dataset}?season={y}": [build(n, y) for n in get_ids(y)] for y in years
        }
    service = FakeService(tmp_path / "calls", listings(records_by_url))
    scope = Scope(years, years, years, extra_sport_ids=[])
    etl_live_run(spark, out_dir=out, service=service.live(), scope=scope, strict=True)
    initial_rows = read_published_rows(out)

    # The API now returns all records for 2021, but marks one division and one team as inactive.
    records_by_url[f"{SEASONS_URL}2021"] = [
        make_calendar(n, 2021) for n in get_ids(2020)
    ]
    for dataset, build in builders.items():
        records_by_url[f"{dataset}?season=2021"] = [
            build(n, 2021, active=n != 12) for n in get_ids(2020)
        ]
    service.listings = listings(records_by_url)
    report_df = fill_coverage_gaps(spark, out, service.live())
    assert collect_sorted_rows(
        report_df, "dataset", "outcome", "n_missing_ids", "n_filled_ids"
    ) == [
        ("divisions", "ok", 2, 1),
        ("seasons", "ok", 2, 2),
        ("teams", "ok", 2, 1),
    ]
    etl_warm_run(spark, out, out, strict=True)
    assert initial_rows < read_published_rows(out)
    new_row_tables = sorted(
        table_name for table_name, _ in read_published_rows(out) - initial_rows
    )
    assert new_row_tables == ["division_seasons", "seasons", "seasons", "team_seasons"]

    raw_fingerprints = [
        fingerprint_folder(path) for path in sorted(Path(out).glob("raw_*"))
    ]
    assert collect_sorted_rows(
        fill_coverage_gaps(spark, out, service.live()), "n_filled_ids"
    ) == [(0,), (0,)]
    land_backfill(spark, service.live(), out, scope)
    assert [
        fingerprint_folder(path) for path in sorted(Path(out).glob("raw_*"))
    ] == raw_fingerprints
