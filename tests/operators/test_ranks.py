from pyspark.sql.functions import desc

from dugout.operators.ranks import with_rank
from tests.support import collect_sorted_rows, settings


def test_ranks_are_consecutive_across_range_partitions(spark):
    df = spark.range(3000).selectExpr("id", "least(id % 7, 2) AS score")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_rank(df, [desc("score"), "id"])
    expected_ids = sorted(range(3000), key=lambda n: (-min(n % 7, 2), n))
    assert len(ranked_df.inputFiles()) > 1
    assert collect_sorted_rows(ranked_df, "rank", "id") == list(
        enumerate(expected_ids, 1)
    )


def test_with_rank_handles_empty_input(spark):
    assert with_rank(spark.range(0), ["id"]).collect() == []
