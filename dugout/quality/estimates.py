"""Approximate checks for large loads. Each scans once and shuffles only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from dugout.functions.parsing import parse_year
from dugout.plans.calendars import get_valid_regular_seasons
from dugout.sources.tables import read_table

KEY_COLUMNS = (
    "id",
    "league_id",
    "division_id",
    "venue_id",
    "parent_org_id",
    "name",
    "location_name",
)
REFERENCE_COLUMNS = (
    "league_id",
    "sport_id",
    "division_id",
    "venue_id",
    "parent_org_id",
)
PERCENTILES = (1, 25, 50, 75, 99)

# 2**13 registers give a relative standard error of about 1.1%.
_HLL_LOG_REGISTERS = 13
# The relative rank error of an estimated percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# Sketches are first merged into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 64


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of the ``KEY_COLUMNS`` per season and overall (``all``)."""
    teams_df = read_table(spark, data_dir, "raw_teams")
    # Hash values first so that the sketch also counts empty strings.
    sketch_aggs = [
        struct(
            count(column).alias("n_values"),
            hll_sketch_agg(
                expr(f"IF({column} IS NULL, NULL, xxhash64({column}))"),
                _HLL_LOG_REGISTERS,
            ).alias("sketch"),
        ).alias(column)
        for column in KEY_COLUMNS
    ]
    return (
        teams_df.filter(f"{parse_year('season')} IS NOT NULL")
        .groupBy("season")
        .agg(*sketch_aggs)
        .unpivot("season", None, "column_name", "summary")
        .withColumn("season", expr("explode(array(season, 'all'))"))
        .groupBy("column_name", "season")
        .agg(
            F.sum("summary.n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("summary.sketch")).alias("est_distinct"),
        )
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter ids in team snapshots, such as catch-all leagues and placeholder venues.

    Includes every id that makes up at least ``share`` of its column's non-null values, and none
    below ``share / 2``. The error in each count is at most ``share * n_values / 10``.
    """
    # A frequent-items sketch with m counters has an error below 3.5 / m of its input count.
    n_counters = math.ceil(35 / share)
    n_candidates = math.ceil(2 / share)
    values_df = (
        read_table(spark, data_dir, "raw_teams")
        .unpivot([], list(REFERENCE_COLUMNS), "column_name", "value")
        .filter("value IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
    )
    sketches_df = (
        values_df.groupBy("column_name", "merge_group")
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k_accumulate(value, {n_counters}) AS s"),
        )
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS n_values"),
            expr(f"approx_top_k_combine(s, {n_counters}) AS s"),
        )
    )
    top_k_sql = (
        f"inline(approx_top_k_estimate(s, {n_candidates})) AS (key_value, est_rows)"
    )
    return (
        sketches_df.selectExpr("column_name", "n_values", top_k_sql)
        .filter(f"est_rows >= {0.75 * share} * n_values")
        .select("column_name", "key_value", "n_values", "est_rows")
    )


def approx_season_lengths(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of regular-season length per sport, for setting outlier thresholds."""
    seasons_df = get_valid_regular_seasons(read_table(spark, data_dir, "raw_seasons"))
    n_days = datediff("regular_end", "regular_start") + 1
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        seasons_df.filter("sport_id IS NOT NULL")
        .groupBy("sport_id")
        .agg(
            count("*").alias("n_seasons"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx(n_days, fractions, _PERCENTILE_ACCURACY).alias(
                "est_days"
            ),
        )
        .select("sport_id", "n_seasons", inline(arrays_zip("percentile", "est_days")))
        .select("sport_id", "percentile", "n_seasons", "est_days")
    )
