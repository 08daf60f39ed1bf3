import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from dugout.errors import DataError, MissingColumnsError
from dugout.sources.datasets import LEAGUES, TEAMS
from dugout.sources.keyed_table import KeyedTable
from dugout.sources.leaves import flatten_records
from dugout.sources.responses import parse_json_records, judge_responses
from dugout.sources.storage import scratch_folder
from dugout.sources.tables import read_table, table_path
from tests.support import make_league, make_response, collect_sorted_rows

# Synthetic teams response bodies, most deliberately invalid, mapped to their expected fault codes.
BODIES = {
    '{"teams": []}': None,
    ' {"te\\u0061ms": [1, null]}\n': None,
    '{"teams": [{"id": 1, "id": 2}]}': None,
    '{"teams": [{"id": 1, "id": 2}]}]': "not_json",
    '{"teams": 1, "teams": 2}': "no_list",
    "": "empty_body",
    " ": "not_json",
    '{"teams": [': "not_json",
    '{"teams": []} trailing': "not_json",
    '{"teams": []}]': "not_json",
    '{"teams": []}, {"seal": [0]}': "not_json",
    '{"teams": [1,]}': "not_json",
    '{"teams": [NaN]}': "not_json",
    "{'teams': []}": "not_json",
    "[]": "no_list",
    "null": "no_list",
    '{"Teams": []}': "no_list",
    '{"teams": "[]"}': "no_list",
    '{"teams": {}}': "no_list",
}


def make_responses_df(spark, data, *bodies):
    responses = [make_response(n, "teams", body=body) for n, body in enumerate(bodies)]
    return read_table(spark, data(api_responses=responses), "api_responses")


def test_body_must_be_valid_json_with_expected_array(spark, data):
    validated_df = judge_responses(make_responses_df(spark, data, *BODIES))
    assert dict(collect_sorted_rows(validated_df, "body", "fault")) == BODIES


def test_type_mismatch_nulls_only_affected_field(spark, data):
    records = '{"id": "7", "season": 2019, "league": 5, "name": "\\u00c5"}, {"id": 8.0}, {"id": 9}'
    bodies = [f'{{"teams": [{records}]}}', f'{{"teams": [{records}, 3]}}']
    parsed_df = parse_json_records(make_responses_df(spark, data, *bodies), TEAMS)
    expected = [
        (0, None, "2019", None, "Å"),
        (1, *[None] * 4),
        (2, 9, None, None, None),
    ]
    columns = ["record_no", "id", "season", "league_id", "name"]
    assert (
        collect_sorted_rows(parsed_df.filter("response_id = 0"), *columns) == expected
    )
    assert collect_sorted_rows(parsed_df.filter("response_id = 1"), *columns) == [
        *expected,
        (3, *[None] * 4),
    ]


def test_duplicate_json_key_uses_last_value(spark, data):
    responses_df = make_responses_df(spark, data, '{"teams": [{"id": 1, "id": 2}, 3]}')
    assert collect_sorted_rows(judge_responses(responses_df), "n_records") == [(2,)]
    assert collect_sorted_rows(parse_json_records(responses_df, TEAMS), "id") == [
        (2,),
        (None,),
    ]


def test_stringified_json_object_is_not_parsed_as_record(spark, data):
    json_array = (
        r'["{\"id\":77}", {"id": 2, "name": "a\\", "link": "\"{"}, "\\", [{"id": 3}]]'
    )
    responses_df = make_responses_df(
        spark,
        data,
        f'{{"teams": {json_array}}}',
        f'{{"x": 1, "x": 2, "teams": {json_array}}}',
    )
    assert collect_sorted_rows(
        parse_json_records(responses_df, TEAMS), "response_id", "record_no", "id"
    ) == [
        (response_id, record_no, 2 if record_no == 1 else None)
        for response_id in (0, 1)
        for record_no in range(4)
    ]


def test_number_in_string_field_is_normalized_to_shortest_form(spark, data):
    responses_df = make_responses_df(
        spark, data, '{"teams": [{"season": 2019.10}, {"season": "2019.10"}]}'
    )
    assert collect_sorted_rows(parse_json_records(responses_df, TEAMS), "season") == [
        ("2019.1",),
        ("2019.10",),
    ]


def test_flatten_preserves_numeric_literals_and_handles_deep_nesting(spark, data):
    nested_json = '{"a": ' * 40 + "true" + "}" * 40
    body = f'{{"teams": [5, {{"x": -0, "y": 1.0, "z": [1e2, "é"], "s": "\\ud800", "d": {nested_json}}}]}}'
    [record] = flatten_records(
        make_responses_df(spark, data, body), ["response_id"]
    ).collect()
    assert record.record_no == 1
    assert {path: tuple(leaf) for path, leaf in record.leaves.items()} == {
        "x": ("integer", "-0"),
        "y": ("decimal", "1.0"),
        "z": ("list", '[1e2,"é"]'),
        "s": ("string", "?"),
        "d" + ".a" * 40: ("boolean", "true"),
    }


def test_read_table_raises_on_missing_column(spark, data, out):
    leagues_df = read_table(spark, data(raw_leagues=[make_league(1)]), "raw_leagues")
    leagues_df.drop("link").write.parquet(table_path(out, "raw_leagues"))
    with pytest.raises(MissingColumnsError, match="link"):
        read_table(spark, out, "raw_leagues")


def test_raw_table_accepts_json_paths_as_column_names(spark, data, out):
    leagues_df = read_table(
        spark, data(raw_leagues=[make_league(1, sport_id=5)]), "raw_leagues"
    )
    json_path_df = leagues_df.toDF(*(column.path for column in LEAGUES.columns))
    json_path_df.selectExpr("1 AS further", "*").write.parquet(
        table_path(out, "raw_leagues")
    )
    assert read_table(spark, out, "raw_leagues").collect() == leagues_df.collect()


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x/"}, sparkContext=spark_context
    )
    assert scratch_folder(configured_spark, "job").startswith("hdfs:///x/job-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "job")


class TestKeyedTable:
    SCHEMA = "key int, value string"

    @pytest.fixture(params=[1, 4], ids=["whole", "in buckets"])
    def table(self, spark, out, request):
        schema = StructType.fromDDL(self.SCHEMA)
        table = KeyedTable(
            spark, out, schema, ("key",), snapshot_after=3, n_buckets=request.param
        )
        assert (
            table.latest_version() is None and collect_sorted_rows(table.read()) == []
        )
        table.create(self.frame(spark, (1, "a"), (2, "b"), (2, "c"), (None, "d")))
        return table

    def frame(self, spark, *records):
        return spark.createDataFrame(list(records), self.SCHEMA)

    def test_upsert_replaces_all_rows_for_matching_keys(self, spark, table):
        table.upsert(self.frame(spark, (2, "x"), (3, "y")))
        table.upsert(self.frame(spark, (3, "z"), (3, "z"), (None, "n")))
        assert collect_sorted_rows(table.read()) == [
            (1, "a"),
            (2, "x"),
            (3, "z"),
            (3, "z"),
            (None, "n"),
        ]
        assert collect_sorted_rows(table.read(1)) == [
            (1, "a"),
            (2, "x"),
            (3, "y"),
            (None, "d"),
        ]

    def test_lookup_prunes_bucket_partitions(self, spark, out, capsys):
        table = KeyedTable(
            spark, out, StructType.fromDDL(self.SCHEMA), ("key",), n_buckets=4
        )
        keys_df = self.frame(spark, (2, "x"))
        table.create(self.frame(spark, *((n, "a") for n in range(20))))
        table.upsert(self.frame(spark))
        assert collect_sorted_rows(table.look_up(keys_df)) == [(2, "a")]
        table.upsert(keys_df)
        assert collect_sorted_rows(table.look_up(keys_df)) == [(2, "x")]
        assert collect_sorted_rows(table.look_up(self.frame(spark))) == []
        table.look_up(keys_df).explain()
        assert re.search(
            r"PartitionFilters: \[[^\]]*key_bucket", capsys.readouterr().out
        )

    def test_open_loads_table_from_path_alone(self, spark, table, out):
        table.upsert(self.frame(spark, (2, "x")))
        assert collect_sorted_rows(KeyedTable.open(spark, out).read()) == [
            (1, "a"),
            (2, "x"),
            (None, "d"),
        ]
        with pytest.raises(DataError, match="no version"):
            KeyedTable.open(spark, f"{out}/elsewhere")

    def test_uncommitted_upsert_is_ignored_then_overwritten(self, spark, table, out):
        initial_rows = collect_sorted_rows(table.read())
        table.upsert(self.frame(spark, (9, "lost")))
        Path(out, "changes", "table_version=1", "_SUCCESS").unlink()
        assert collect_sorted_rows(table.read()) == initial_rows
        table.upsert(self.frame(spark, (1, "new")))
        assert collect_sorted_rows(table.read()) == [(1, "new"), *initial_rows[1:]]

    def test_compacts_changes_into_snapshot_at_threshold(self, spark, table):
        for value in "xyz":
            table.upsert(self.frame(spark, (2, value)))
        assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "z"), (None, "d")]
        assert all(
            "snapshots/table_version=3" in path for path in table.read().inputFiles()
        )
