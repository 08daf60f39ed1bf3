"""Predict game counts, so that seasons with a missing count need not be dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from dugout.learning.examples import build_season_examples
from dugout.operators.joins import lookup_join
from dugout.sources.storage import stage
from dugout.sources.tables import read_table

# Grouping keys for similar seasons, from the broadest to the most specific.
PEER_GROUPS = (("start_month", "n_months"), ("sport_id",), ("league_id", "sport_id"))

# Smoothing strength: at this many seasons, a group weighs as much as all broader groups combined.
_PRIOR_SEASONS = 3

# Rounding limits cardinality to a few thousand values, which bounds the state of an exact median.
_MEDIAN_LOG_PACE = "median(round(ln(n_games / n_days) * 200)) / 200"


def learn_missing_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate games per day for each peer group and predict every season's game count.

    The estimate starts at the median of all training seasons. It is then blended with each peer
    group's median, weighted by group size, so an unseen sport or league falls back to seasons with
    a similar calendar. Without training rows the prediction is null.
    """
    raw_seasons = read_table(spark, data_dir, "raw_seasons")
    examples = build_season_examples(raw_seasons, has_label="n_games >= 1").selectExpr(
        "league_id",
        "season",
        "sport_id",
        "n_games",
        "n_days",
        "role",
        "month(regular_start) AS start_month",
        "n_days DIV 30 AS n_months",
    )
    examples = stage(examples, "game-count-examples")
    train = examples.filter("role = 'train'")

    global_median = train.selectExpr(_MEDIAN_LOG_PACE).first()[0]
    estimates = examples.withColumn("log_pace", lit(global_median).cast("double"))
    for group_cols in PEER_GROUPS:
        group_stats = train.groupBy(*group_cols).agg(
            expr(f"{_MEDIAN_LOG_PACE} AS usual"),
            expr(f"count(*) / (count(*) + {_PRIOR_SEASONS}) AS trust"),
        )
        smoothed = expr("log_pace + coalesce(trust * (usual - log_pace), 0)")
        estimates = lookup_join(estimates, group_stats, group_cols).withColumn(
            "log_pace", smoothed
        )
        estimates = estimates.drop("usual", "trust")

    return estimates.selectExpr(
        "league_id",
        "season",
        "n_games AS num_games",
        "role",
        "IF(log_pace IS NULL, NULL, greatest(exp(log_pace) * n_days, 1D)) AS predicted_games",
    )
