from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dugout.errors import FailedRequestsError
from dugout.ingest.discovery import flatten_response_records
from dugout.ingest.extract import extract_by_sport, extract_seasons, extract_teams
from dugout.ingest.health import quarantine_bad_responses
from dugout.ingest.landing import land_datasets
from dugout.ingest.scope import Scope
from dugout.sources.tables import read_table
from tests.support import (
    division,
    fingerprint_folder,
    make_response,
    collect_sorted_rows,
    make_sport,
    write_file,
)


@pytest.fixture
def log_dir(data):
    return data(
        api_responses=[
            make_response(
                1,
                "teams",
                params={"season": 2000},
                status=500,
                body="made-up error page",
            ),
            make_response(2, "teams", [{"id": 1}, {"id": 1}], {"season": 2000}),
            make_response(3, "teams", [{"id": 2}], {"season": 2000}),
            make_response(4, "teams", params={"season": 2001}, status=404),
            make_response(
                5, "teams", [{"id": 3, "teamCode": "c"}], {"season": 2000, "sportId": 7}
            ),
            make_response(
                6, "teams", [{"id": 4}], {"season": 2000, "fields": "teams,id"}
            ),
            make_response(7, "divisions", [{"id": 5}], {"season": 2000}),
            make_response(8, "seasons", [{"id": 6}], {"seasons": "2001,2000"}),
            make_response(9, "seasons", [{"id": 7}], {"seasons": "2001"}),
        ]
    )


def test_extraction_lands_first_valid_response_and_reports_failed_urls(
    spark, log_dir, out
):
    extract_teams(spark, log_dir, out)
    assert collect_sorted_rows(read_table(spark, out, "raw_teams"), "id") == [
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/unanswered/teams")) == [
        ("/api/v1/teams?season=2001",)
    ]


def test_strict_extraction_lands_nothing_if_any_url_fails(spark, log_dir, out):
    with pytest.raises(FailedRequestsError, match="season=2001"):
        extract_teams(spark, log_dir, out, strict=True)
    assert not Path(out, "raw_teams.parquet").exists()


@pytest.mark.parametrize(
    ("job", "scope", "ids"),
    [
        (extract_teams, Scope(team_years=[2000], sport_id=0), [1, 1]),
        (extract_teams, Scope(sport_id=7), [3]),
        (extract_teams, Scope(team_fields=["teams", "id"]), [4]),
        (extract_teams, Scope(team_years=[]), []),
        (extract_seasons, Scope(season_years=[2001]), [7]),
    ],
)
def test_extraction_filters_responses_by_scope(spark, log_dir, job, scope, ids):
    assert collect_sorted_rows(job(spark, log_dir, scope=scope, strict=True), "id") == [
        (n,) for n in ids
    ]


def test_extract_by_sport_partitions_output_and_preserves_columns(spark, log_dir, out):
    extract_by_sport(spark, log_dir, out)
    partition_df = spark.read.parquet(f"{out}/by_sport/teams/asked_sport_id=7")
    assert collect_sorted_rows(partition_df, "id", "team_code", "asked_season") == [
        (3, "c", 2000)
    ]


def test_landing_skips_complete_datasets_and_reloads_incomplete_ones(
    spark, log_dir, out
):
    write_file(f"{out}/raw_sports.parquet", "raw_sports", [make_sport(9)])
    write_file(
        f"{out}/raw_divisions.parquet/cut-off.parquet", "raw_divisions", [division(99)]
    )
    assert collect_sorted_rows(land_datasets(spark, log_dir, out)) == [
        ("divisions", "landed", 1, 1, 5, 5),
        ("leagues", "landed", 0, 0, None, None),
        ("seasons", "landed", 2, 2, 6, 7),
        ("sports", "kept", 1, 1, 9, 9),
        ("teams", "landed", 2, 1, 1, 1),
    ]

    fingerprint_before = fingerprint_folder(out)
    rerun_df = land_datasets(spark, "a folder that is never read", out)
    assert collect_sorted_rows(rerun_df, "action") == [("kept",)] * 5
    assert fingerprint_folder(out) == fingerprint_before
    with pytest.raises(FailedRequestsError):
        land_datasets(spark, log_dir, out, strict=True)


def test_bad_responses_are_quarantined_with_their_bodies(spark, log_dir, out):
    quarantine_bad_responses(spark, log_dir, out)
    quarantine_df = spark.read.parquet(f"{out}/bad_responses")
    assert collect_sorted_rows(quarantine_df, "response_id", "recovered", "body")[
        0
    ] == (1, True, "made-up error page")


def test_each_dataset_flattens_to_wide_table_with_typed_column_per_json_path(
    spark, data, out
):
    teams = [
        {
            "id": 1,
            "venue": {"roofed": True, "height": 2},
            "tags": ["a"],
            "code": 10**20,
        },
        {"id": 2, "ID": "other case", "venue": {"height": 2.5}, "record_no": 7},
    ]
    data_dir = data(
        api_responses=[make_response(1, "teams", teams), make_response(2, "a/b", [{}])]
    )
    for _ in range(2):
        flatten_response_records(spark, data_dir, out)
    wide_df = spark.read.parquet(f"{out}/wide/dataset=teams").orderBy("record_no")
    assert wide_df.toArrow().to_pydict() == {
        "response_id": [1, 1],
        "record_no": [0, 1],
        "id": [1, 2],
        "venue.height": [2.0, 2.5],
        "ID_": [None, "other case"],
        "code": [str(10**20), None],
        "record_no_": [None, 7],
        "tags": ['["a"]', None],
        "venue.roofed": [True, None],
    }
    assert collect_sorted_rows(spark.read.parquet(f"{out}/wide"), "dataset") == [
        ("a/b",),
        ("teams",),
        ("teams",),
    ]


def test_flattening_preserves_all_fields_of_very_wide_record(spark, data, out):
    record = {f"field{n}": n for n in range(10_001)}
    responses = [
        make_response(1, "teams", [record]),
        make_response(2, "sports", [{"id": 1}]),
    ]
    assert (
        flatten_response_records(spark, data(api_responses=responses), out).count()
        == 10_002
    )
    [wide_row] = pq.read_table(f"{out}/wide/dataset=teams").to_pylist()
    assert wide_row == {"response_id": 1, "record_no": 0} | record
    assert pq.read_table(f"{out}/wide/dataset=sports")["id"].to_pylist() == [1]


def test_api_field_names_are_not_interpreted_as_sql(spark, data, out):
    # Synthetic adversarial names: a variable that Spark would substitute, quotes, and a reserved name.
    record = {"${env:PATH}": 1, "it's `x`\\": 2, "dataset": 3}
    flatten_response_records(
        spark, data(api_responses=[make_response(1, "teams", [record])]), out
    )
    [row] = (
        spark.read.parquet(f"{out}/wide")
        .drop("response_id", "record_no")
        .toArrow()
        .to_pylist()
    )
    assert row == {"${env:PATH}": 1, "it's `x`\\": 2, "dataset_": 3, "dataset": "teams"}
