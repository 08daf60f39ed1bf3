import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, udf

from dugout.curation.cascade import cascade_orphan_removal
from dugout.curation.collection import Collection, validate_custom_collection
from dugout.curation.keys import league_key_violations, sport_season_rejects
from dugout.curation.live import etl_live_run
from dugout.curation.pipeline import etl_warm_run
from dugout.curation.publish import publish
from dugout.curation.stepwise import etl_step, etl_table_by_table
from dugout.curation.tables import curate_sports
from dugout.definitions import definition
from dugout.errors import ContractViolationError, DataError, FailedRequestsError
from dugout.ingest.scope import Scope
from dugout.operators.contracts import STRING, UINT32, Contract, Field, as_checked
from dugout.plans.contracts import CONTRACTS
from dugout.quality.rules import quarantine_invalid_rows
from tests import support
from tests.fake_service import FakeService
from tests.support import (
    make_calendar,
    division,
    make_league,
    collect_sorted_rows,
    run_sql,
    make_sport,
    team,
)

# Valid tables in which only the sport filter removes rows: sport 2, and the season of sport 77.
VALID_RAW_TABLES = {
    "raw_sports": [make_sport(1), make_sport(2)],
    "raw_leagues": [make_league(10), make_league(11)],
    "raw_seasons": [make_calendar(10), make_calendar(99, sport_id=77)],
    "raw_divisions": [division(100)],
    "raw_teams": [team(1), team(2, league_id=None)],
}
EXPECTED_VALID_COUNTS = [1, 2, 1, 1, 1, 2, 2]


def read_parquet(*path_parts):
    return pq.read_table(Path(*path_parts))


def test_strict_run_publishes_all_typed_tables_or_none(spark, data, out):
    report = etl_warm_run(spark, data(**VALID_RAW_TABLES), out, strict=True).collect()
    assert [(row.table_name, row.n_kept) for row in report] == list(
        zip(CONTRACTS, EXPECTED_VALID_COUNTS)
    )
    for name, contract in CONTRACTS.items():
        published_df = spark.read.parquet(f"{out}/curated/{name}")
        assert published_df.dtypes == [
            (f.name, f.type.spark_type) for f in contract.fields
        ]
    assert read_parquet(out, "rejected", "sports")["failed_rules"].to_pylist() == [
        ["no_season"]
    ]
    assert read_parquet(out, "rejected", "seasons")["failed_rules"].to_pylist() == [
        ["unknown_sport"]
    ]

    fingerprint_before = support.fingerprint_folder(out)
    invalid_dir = data(
        **VALID_RAW_TABLES | {"raw_teams": [team(1, league_id=99), team(2, name=None)]}
    )
    with pytest.raises(ContractViolationError) as exc_info:
        etl_warm_run(spark, invalid_dir, out, strict=True)
    assert exc_info.value.counts == {
        ("team_seasons", "null:team_name"): 1,
        ("team_seasons", "unknown_league"): 1,
    }
    assert support.fingerprint_folder(out) == fingerprint_before


def test_live_run_resumes_after_failure_and_reruns_without_api_calls(
    spark, tmp_path, out
):
    urls = {
        "sports": "sports",
        "leagues": "leagues",
        "seasons": "leagues?hydrate=schedule&seasons=2024",
        "divisions": "divisions?season=2024",
        "teams": "teams?season=2024",
    }
    records_by_url = {
        f"/api/v1/{url}": [
            support.to_json_record(dataset, row)
            for row in VALID_RAW_TABLES[f"raw_{dataset}"]
        ]
        for dataset, url in urls.items()
    }
    service = FakeService(
        tmp_path / "calls", records_by_url, silent=["/api/v1/leagues"]
    )
    options = {
        "scope": Scope([2024], [2024], [2024], extra_sport_ids=[]),
        "strict": True,
    }
    with pytest.raises(FailedRequestsError):
        etl_live_run(spark, out_dir=out, service=service.live(), **options)

    service.silent.clear()
    report = collect_sorted_rows(
        etl_live_run(spark, out_dir=out, service=service.live(), **options)
    )
    assert {row[0]: row[-1] for row in report} == dict(
        zip(CONTRACTS, EXPECTED_VALID_COUNTS)
    )
    fingerprint_before = support.fingerprint_folder(f"{out}/raw_teams.parquet")
    assert (
        collect_sorted_rows(
            etl_live_run(spark, out_dir=out, service=service.live(), **options)
        )
        == report
    )
    assert support.fingerprint_folder(f"{out}/raw_teams.parquet") == fingerprint_before
    assert service.calls[len(urls) :] == ["/api/v1/leagues"]


def test_rerun_overwrites_curated_and_rejected_tables(spark, data, out):
    invalid_dir = data(raw_sports=[make_sport(1), make_sport(2, code="long")])
    with pytest.raises(ContractViolationError, match="length:sport_code"):
        curate_sports(spark, invalid_dir, out, strict=True)
    assert not Path(out).exists()
    curate_sports(spark, invalid_dir, out)
    assert read_parquet(out, "rejected", "sports")["sport_id"].to_pylist() == [2]
    curate_sports(spark, data(raw_sports=[make_sport(3)]), out)
    assert read_parquet(out, "curated", "sports")["sport_id"].to_pylist() == [3]
    assert read_parquet(out, "rejected", "sports").num_rows == 0


def test_publish_computes_table_once_and_unpersists_it(spark, out):
    n_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_calls(value):
        n_calls.add(1)
        return value

    checked_df = as_checked(spark.range(10).select(count_calls("id").alias("id")))
    checked_df = checked_df.withColumn(
        "failed_rules", expr("IF(id < 3, array('low'), failed_rules)")
    )
    publish(spark, {"numbers": checked_df}, out, strict=True, tolerated=["low"])
    assert n_calls.value == 10 and not checked_df.is_cached
    assert read_parquet(out, "curated", "numbers").num_rows == 7


def test_sport_filter_requires_upstream_steps_and_tolerates_unmatched_rows(
    spark, data, out
):
    data_dir = data(**VALID_RAW_TABLES)
    etl_step(spark, data_dir, out, "sports")
    with pytest.raises(DataError, match="needs step seasons"):
        etl_step(spark, data_dir, out, "sport_filter")
    etl_step(spark, data_dir, out, "seasons")
    report_df = etl_step(spark, data_dir, out, "sport_filter", strict=True)
    assert collect_sorted_rows(report_df) == [("seasons", 2, 1), ("sports", 2, 1)]


def test_strict_stepwise_run_fails_on_team_with_null_league_id(spark, data, out):
    with pytest.raises(ContractViolationError) as exc_info:
        etl_table_by_table(spark, data(**VALID_RAW_TABLES), out, strict=True)
    assert exc_info.value.counts == {("team_seasons", "null:league_id"): 1}
    assert Path(out, "teams").exists() and not Path(out, "league_keys").exists()


def test_sport_rejects_are_written_with_all_columns(spark, data, out):
    sport_season_rejects(spark, data(**VALID_RAW_TABLES), out)
    assert read_parquet(out, "unmatched", "sports")["sport_name"].to_pylist() == [
        "Sport 2"
    ]
    assert read_parquet(out, "unmatched", "seasons")["n_games"].to_pylist() == [162]


def test_strict_league_key_check_raises_only_on_violation(spark, data):
    assert (
        collect_sorted_rows(
            league_key_violations(spark, data(**VALID_RAW_TABLES), strict=True)
        )
        == []
    )
    orphaned_dir = data(
        **VALID_RAW_TABLES | {"raw_divisions": [division(100, league_id=99)]}
    )
    with pytest.raises(ContractViolationError, match="divisions: unknown_league"):
        league_key_violations(spark, orphaned_dir, strict=True)


def test_custom_collection_validates_contracts_and_shared_key(spark, data, out):
    key_field = Field("id", UINT32)
    collection = Collection(
        contracts=(
            Contract(
                "raw_leagues", (key_field, Field("name", STRING)), primary_key=("id",)
            ),
            Contract(
                "raw_seasons",
                (key_field, Field("sport_id", UINT32)),
                (),
                {"low": "sport_id < 9"},
            ),
        ),
        shared_key="id",
    )
    assert collect_sorted_rows(
        validate_custom_collection(
            spark, data(**VALID_RAW_TABLES), out, collection=collection
        )
    ) == [
        ("raw_leagues", 11, ["shared_key"]),
        ("raw_seasons", 99, ["low"]),
    ]
    assert read_parquet(out, "curated", "raw_leagues").to_pylist() == [
        {"id": 10, "name": "League 10"}
    ]


def test_quarantine_stores_each_invalid_row_as_json(spark, messy_dir, empty_dir, out):
    quarantine_df = quarantine_invalid_rows(spark, messy_dir, out)
    expected = run_sql(definition("invalid_rows"), messy_dir)
    support.assert_same_rows(quarantine_df.drop("record"), expected)
    for row in spark.read.parquet(f"{out}/quarantine").collect():
        record = json.loads(row.record)
        columns = CONTRACTS[row.table_name].columns
        assert list(record) == columns and record[columns[0]] == row.entity_id

    quarantine_invalid_rows(spark, empty_dir, out)
    assert spark.read.parquet(f"{out}/quarantine").count() == 0


def remove_orphans(tables):
    """Remove orphaned rows iteratively until the tables reach a fixed point."""
    while True:
        sport_ids, league_ids, division_ids, team_ids = (
            {row[f"{entity}_id"] for row in tables[f"{entity}s"]}
            for entity in ("sport", "league", "division", "team")
        )
        sport_ids_with_seasons = {row["sport_id"] for row in tables["seasons"]}
        team_season_keys = {
            (row["team_id"], row["season"]) for row in tables["team_seasons"]
        }
        team_ids_with_seasons = {team_id for team_id, _ in team_season_keys}
        integrity_checks = {
            "sports": lambda row: row["sport_id"] in sport_ids_with_seasons,
            "leagues": lambda row: True,
            "seasons": lambda row: row["sport_id"] in sport_ids
            and row["league_id"] in league_ids,
            "divisions": lambda row: row["league_id"] in league_ids,
            "division_seasons": lambda row: row["division_id"] in division_ids,
            "teams": lambda row: row["team_id"] in team_ids_with_seasons,
            "team_seasons": lambda row: (
                row["team_id"] in team_ids
                and row["sport_id"] in sport_ids
                and (row["league_id"] == -1 or row["league_id"] in league_ids)
                and (row["division_id"] is None or row["division_id"] in division_ids)
                and (
                    row["parent_org_id"] is None
                    or (row["parent_org_id"], row["season"]) in team_season_keys
                )
            ),
        }
        filtered_tables = {
            name: list(filter(integrity_checks[name], table))
            for name, table in tables.items()
        }
        if filtered_tables == tables:
            return tables
        tables = filtered_tables


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir", "empty_dir"])
def test_cascade_orphan_removal_matches_iterative_reference(
    spark, request, out, folder
):
    data_dir = request.getfixturevalue(folder)
    valid_tables = {}
    for name in CONTRACTS:
        checked_sql = definition(
            "checked_seasons" if name == "seasons" else f"curate_{name}"
        )
        valid_sql = f"SELECT * EXCLUDE (failed_rules) FROM ({checked_sql}) WHERE failed_rules = []"
        valid_tables[name] = run_sql(valid_sql, data_dir).to_pylist()
    expected = remove_orphans(valid_tables)

    assert cascade_orphan_removal(spark, data_dir, out).collect() == [
        (
            name,
            len(valid_tables[name]),
            len(valid_tables[name]) - len(expected[name]),
            len(expected[name]),
        )
        for name in CONTRACTS
    ]
    for name, table in expected.items():
        assert sorted(
            map(str, read_parquet(out, "curated", name).to_pylist())
        ) == sorted(map(str, table))
