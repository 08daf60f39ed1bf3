"""Classify seasons by sport from calendar features, to suggest a sport where it is missing."""

import math

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, get, lit

from dugout.learning.examples import build_season_examples
from dugout.session import cached
from dugout.sources.storage import stage
from dugout.sources.tables import read_table

FEATURES = (
    "start_day",
    "start_day + n_days",
    "n_days",
    "n_games",
    "n_games / n_days",
    "n_teams",
    "n_wildcard_teams",
    "has_divisions",
    "has_split_season",
    "datediff(regular_start, season_start)",
    "datediff(season_end, regular_end)",
    "all_star_game IS NOT NULL",
)

TREE_PARAMS = {"maxBins": 64, "impurity": "entropy"}

# The maximum tree depth that Spark supports.
_MAX_TREE_DEPTH = 30

_ROWS_PER_TASK = 100_000

# Sentinel below every real feature value, so that a tree split can isolate missing values.
_MISSING_VALUE = -1e7


def learn_missing_sports(
    spark: SparkSession, data_dir: str, *, seed: int = 7
) -> DataFrame:
    """Train a decision tree on dates, counts and flags, and predict every season's sport.

    Each sport in the training set is a class. Without training rows the prediction is null.
    """
    features_sql = ", ".join(
        f"coalesce(CAST({feature} AS DOUBLE), {_MISSING_VALUE})" for feature in FEATURES
    )
    output_cols = ["league_id", "season", "sport_id", "role"]
    examples = build_season_examples(
        read_table(spark, data_dir, "raw_seasons"), "sport_id IS NOT NULL"
    )
    examples = stage(
        examples.selectExpr(*output_cols, f"array({features_sql}) AS features"),
        "sport-examples",
    )
    train = examples.filter("role = 'train'")

    class_counts = dict(sorted(train.groupBy("sport_id").count().collect()))
    if len(class_counts) < 2:
        constant_prediction = lit(next(iter(class_counts), None)).cast("bigint")
        return examples.select(
            *output_cols, constant_prediction.alias("predicted_sport_id")
        )

    classes = expr(f"array({', '.join(f'{sport_id}L' for sport_id in class_counts)})")
    labelled = train.withColumn("label", array_position(classes, col("sport_id")) - 1)
    model = _fit_tree(labelled, len(class_counts), sum(class_counts.values()), seed)
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    predicted_sport_id = get(classes, col("prediction").cast("int"))
    return scored.select(*output_cols, predicted_sport_id.alias("predicted_sport_id"))


def _fit_tree(
    labelled: DataFrame, n_classes: int, n_rows: int, seed: int
) -> DecisionTreeClassificationModel:
    # Spark samples bins by row position; repartition and sort so file layout cannot affect them.
    weighted = (
        labelled.groupBy("features", "label")
        .count()
        .repartition(math.ceil(n_rows / _ROWS_PER_TASK), "features", "label")
        .sortWithinPartitions("features", "label")
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    instances = weighted.select(
        array_to_vector("features").alias("features"),
        col("label").cast("double").alias("label", metadata=label_metadata),
        "count",
    )
    # Allow over thirty leaves per sport, so that rare classes get their own leaves too.
    depth = min(n_classes.bit_length() + 5, _MAX_TREE_DEPTH)
    tree = DecisionTreeClassifier(
        weightCol="count", maxDepth=depth, seed=seed, **TREE_PARAMS
    )
    with cached(instances):
        return tree.fit(instances)
