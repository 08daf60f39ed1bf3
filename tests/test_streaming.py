"""Test that streaming results are correct regardless of row order, batching, duplicates or replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from dugout.definitions import definition
from dugout.errors import DataError
from dugout.jobs import JOBS
from dugout.sources.keyed_table import KeyedTable
from dugout.streaming.monitoring import stream_fetch_health
from dugout.streaming.responses import read_committed_records, stream_land_responses
from dugout.streaming.runner import StreamOptions
from dugout.streaming.team_records import stream_location_modes
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    make_refresh,
    make_response,
    collect_sorted_rows,
    run_sql,
    team,
    write_file,
)

ONE_FILE_AT_A_TIME = StreamOptions(max_files=1)


def write_file_atomically(data_dir, table, part_number, records):
    """Write a Parquet file and rename it into place atomically, as file stream sources require."""
    staging_path = data_dir / f"{table}.parquet" / "_incoming"
    write_file(staging_path, table, records)
    staging_path.rename(staging_path.with_name(f"part-{part_number}.parquet"))


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash after a micro-batch writes its output."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.mark.parametrize("job", [name for name in JOBS if name.startswith("stream_")])
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, messy_dir, tmp_path, out, job
):
    rng = random.Random(0)
    data_dir = tmp_path / "arriving"
    tables = generate_messy_tables(seed=1)
    for table in ("raw_teams", "raw_leagues"):
        write_file_atomically(data_dir, table, 0, tables[table])

    streaming_tables = ("team_refreshes", "api_requests", "api_responses")
    for table in streaming_tables:
        rng.shuffle(tables[table])
        write_file_atomically(data_dir, table, 0, tables[table][0::3])
        write_file_atomically(data_dir, table, 1, tables[table][1::3])
    JOBS[job](spark, str(data_dir), out, options=ONE_FILE_AT_A_TIME)
    remove_last_commit(out)

    for table in streaming_tables:
        write_file_atomically(
            data_dir, table, 2, tables[table][2::3] + tables[table][:20]
        )
    assert_same_rows(
        JOBS[job](spark, str(data_dir), out), run_sql(definition(job), messy_dir)
    )


@pytest.mark.parametrize("order", [(3, 2), (2, 3)])
def test_parquet_output_is_deduplicated_by_url_in_any_arrival_order(
    spark, tmp_path, out, order
):
    def run_and_assert_deduplicated():
        stream_land_responses(spark, str(data_dir), out)
        assert collect_sorted_rows(
            spark.read.parquet(f"{out}/raw/teams"), "response_id", "id"
        ) == [(2, 2), (5, 5)]
        assert collect_sorted_rows(
            spark.read.parquet(f"{out}/bad_responses"), "response_id"
        ) == [(1,)]

    data_dir = tmp_path / "arriving"
    duplicate_responses = [
        make_response(1, "teams", status=500),
        make_response(5, "teams", [{"id": 5}], {"season": 2000}),
    ]
    first, second = (make_response(n, "teams", [{"id": n}]) for n in order)
    write_file_atomically(data_dir, "api_responses", 0, [first, *duplicate_responses])
    stream_land_responses(spark, str(data_dir), out)
    write_file_atomically(data_dir, "api_responses", 1, [second, *duplicate_responses])
    run_and_assert_deduplicated()

    remove_last_commit(out)
    if order == (3, 2):
        # Simulate a crash partway through rewriting the first batch's partition.
        for path in Path(out, "raw", "teams", "batch=0").glob("*.parquet"):
            path.unlink()
    run_and_assert_deduplicated()
    assert collect_sorted_rows(read_committed_records(spark, out, "teams"), "id") == [
        (2,),
        (5,),
    ]


def test_single_row_batch_reads_only_matching_votes_bucket(spark, tmp_path, out):
    data_dir = tmp_path / "arriving"
    write_file_atomically(data_dir, "raw_teams", 0, [team(n) for n in range(200)])
    write_file_atomically(data_dir, "team_refreshes", 0, [make_refresh(1, 1, team(7))])
    stream_location_modes(spark, str(data_dir), out)

    # Corrupt all other buckets so the test fails if any of them is read.
    [updated_bucket] = Path(out, "votes", "changes").glob("*/key_bucket=*")
    snapshot_files = list(Path(out, "votes", "snapshots").rglob("*.parquet"))
    for path in snapshot_files:
        if path.parent.name != updated_bucket.name:
            path.write_bytes(b"unreadable")
    write_file_atomically(data_dir, "team_refreshes", 1, [make_refresh(2, 2, team(7))])
    location_modes_df = stream_location_modes(
        spark, str(data_dir), out, options=StreamOptions(table_buckets=3)
    )
    assert len(snapshot_files) == 16 and collect_sorted_rows(location_modes_df) == [
        (7, "Avon", 3, 3, False)
    ]


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path, out):
    data_dir = tmp_path / "arriving"
    options = StreamOptions(every="100 milliseconds")
    write_file_atomically(data_dir, "api_responses", 0, [make_response(1, "teams")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_fetch_health, spark, str(data_dir), out, options=options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_file_atomically(
                    data_dir,
                    "api_responses",
                    1,
                    [make_response(1, "teams"), make_response(2, "teams")],
                )
                # Wait twice: the first call may return after a trigger that started before the file existed.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert collect_sorted_rows(future.result(), "n_requests") == [(2,)]
    assert collect_sorted_rows(
        KeyedTable.open(spark, f"{out}/fetch_health").read()
    ) == collect_sorted_rows(future.result())


def test_stream_raises_on_missing_input_instead_of_idling(spark, tmp_path):
    with pytest.raises(DataError, match="api_responses"):
        stream_fetch_health(spark, str(tmp_path))


def test_late_arriving_rows_are_not_dropped(spark, tmp_path, out):
    data_dir = tmp_path / "arriving"
    for part_number, hours in enumerate([[90_000], [1, 9, 90_000]]):
        write_file_atomically(
            data_dir,
            "api_responses",
            part_number,
            [make_response(3600 * h, "teams") for h in hours],
        )
        health_df = stream_fetch_health(spark, str(data_dir), out)
    assert collect_sorted_rows(health_df, "n_requests") == [(1,)] * 3
