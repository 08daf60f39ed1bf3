from pathlib import Path

from dugout.definitions import definition
from dugout.history.refreshes import upsert_team_refreshes
from dugout.history.seasons import append_new_season, build_history, open_team_history
from dugout.sources.tables import read_table
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    fingerprint_folder,
    make_refresh,
    collect_sorted_rows,
    run_sql,
    team,
)


def test_upsert_is_unaffected_by_split_reordered_or_duplicate_refreshes(
    spark, data, messy_dir, out
):
    tables = generate_messy_tables(seed=1)
    refreshes = tables["team_refreshes"]
    for batch in (refreshes[100:], refreshes[:60], refreshes[40:120]):
        data_dir = data(raw_teams=tables["raw_teams"], team_refreshes=batch)
        merged_df = upsert_team_refreshes(spark, data_dir, out)
    assert_same_rows(merged_df, run_sql(definition("upsert_team_refreshes"), messy_dir))

    null_key_df = spark.read.parquet(f"{out}/keyless/team_refreshes")
    expected = {
        row["refresh_id"] for row in refreshes if None in (row["id"], row["season"])
    }
    assert collect_sorted_rows(null_key_df, "refresh_id") == [
        (n,) for n in sorted(expected)
    ]


def test_interrupted_upsert_can_be_rerun_without_rewriting_snapshots(spark, data, out):
    data_dir = data(
        raw_teams=[team(1), team(2)],
        team_refreshes=[
            make_refresh(1, 5, team(1, name="New")),
            make_refresh(2, 4, team(1, name="Stale")),
        ],
    )
    upsert_team_refreshes(spark, data_dir, out)
    fingerprint_before = fingerprint_folder(f"{out}/team_snapshots/snapshots")
    Path(out, "team_snapshots", "changes", "table_version=1", "_SUCCESS").unlink()

    merged_df = upsert_team_refreshes(spark, data_dir, out)
    assert collect_sorted_rows(merged_df, "name", "origin") == [
        ("New", "updated"),
        ("Team 2", "landed"),
    ]
    assert fingerprint_folder(f"{out}/team_snapshots/snapshots") == fingerprint_before


def test_new_season_updates_only_imputed_locations(spark, data, out):
    locations = {2000: "Brill", 2001: None, 2002: "Avon"}
    data_dir = data(
        raw_teams=[
            team(1, year, location_name=location)
            for year, location in locations.items()
        ]
    )
    assert collect_sorted_rows(
        append_new_season(spark, data_dir, out, season=2002)
    ) == [
        (1, "2001", 10, "update", "Brill", "Avon"),
        (1, "2002", 10, "insert", None, "Avon"),
    ]


def test_incremental_load_matches_full_rebuild_and_is_idempotent(
    spark, data, messy_dir, out
):
    prior_rows = [
        row
        for row in generate_messy_tables(seed=1)["raw_teams"]
        if row["season"] != "2026"
    ]
    append_new_season(spark, data(raw_teams=prior_rows), out, season=2025)
    assert append_new_season(spark, messy_dir, out).count() > 0
    assert append_new_season(spark, messy_dir, out).count() == 0
    rebuilt_df = build_history(read_table(spark, messy_dir, "raw_teams"))
    assert collect_sorted_rows(
        open_team_history(spark, out).read()
    ) == collect_sorted_rows(rebuilt_df)
