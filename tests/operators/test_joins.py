import pytest
from pyspark.sql.functions import spark_partition_id

from dugout.operators.joins import flag_match, lookup_join, semi_join, anti_join
from dugout.operators.modes import impute_by_mode
from dugout.operators.repeats import flag_repeats
from tests.support import collect_sorted_rows, settings

N_ROWS = 90_000

# Disable broadcast joins and lower the AQE thresholds so a small table behaves like a large one.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def facts(spark):
    return spark.createDataFrame([(1,), (2,), (None,)], "ref int")


def test_lookup_join_is_null_safe_only_when_enabled(spark, facts):
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "id bigint, name string"
    )
    assert collect_sorted_rows(lookup_join(facts, lookup_df, {"ref": "id"})) == [
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert collect_sorted_rows(
        lookup_join(facts, lookup_df, {"ref": "id"}, nulls_match=True)
    )[-1] == (None, "none")


def test_duplicate_and_null_lookup_keys_do_not_affect_matches(spark, facts):
    lookup_df = spark.createDataFrame([(1,), (1,), (None,)], "ref bigint")
    assert collect_sorted_rows(semi_join(facts, lookup_df, "ref")) == [(1,)]
    assert collect_sorted_rows(anti_join(facts, lookup_df, "ref")) == [(2,), (None,)]
    assert collect_sorted_rows(flag_match(facts, lookup_df, "ref", "found")) == [
        (1, True),
        (2, False),
        (None, False),
    ]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: flag_repeats(df, {"is_repeated": ["key"]}),
        lambda df: impute_by_mode(df, "key", "value"),
        lambda df: flag_match(df, df, "key", "found"),
    ],
    ids=["flag_repeats", "impute_by_mode", "flag_match"],
)
def test_skewed_key_is_split_across_partitions(spark, operator):
    skewed_df = spark.range(N_ROWS, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key",
        "IF(id % 30 < 2, 'x', NULL) AS value",
        "md5(string(id))",
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        partition_ids = (
            operator(skewed_df)
            .withColumn("task", spark_partition_id())
            .toArrow()["task"]
        )
    assert len(partition_ids) == N_ROWS
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < N_ROWS / 10
