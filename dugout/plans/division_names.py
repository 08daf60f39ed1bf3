"""Weighted voting across snapshots to choose each division's canonical name.

A snapshot contributes one vote per matching league row, or one if there is no match. A snapshot
with a null name votes for the fallback ``LEAGUE(ID)``, derived from that league row. Both sides are
aggregated before the join, so duplicates increase weights instead of causing join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr, isnull

from dugout.operators.joins import lookup_join
from dugout.operators.repair import fill_missing_label

_VOTE_GROUP_COLUMNS = ("league_id", "is_unnamed")


def count_name_votes(
    raw_divisions: DataFrame, raw_leagues: DataFrame, *, contenders_only: bool = False
) -> DataFrame:
    """Return ``id``, ``name``, ``n_votes`` and ``n_unnamed`` for every candidate name.

    With ``contenders_only``, votes for fallback names that cannot win are pruned. This leaves the
    winners unchanged and avoids join fan-out for leagues with many distinct names.
    """
    name_counts_df = (
        raw_divisions.filter("id IS NOT NULL")
        .groupBy("id", "league_id", "name")
        .agg(count("*").alias("n_snapshots"), isnull("name").alias("is_unnamed"))
    )
    # Named snapshots only need the league's row count; unnamed ones need a count per league name.
    weights_df = (
        raw_leagues.selectExpr(
            "id AS league_id",
            "stack(2, true, name, false, NULL) AS (is_unnamed, league_name)",
        )
        .groupBy(*_VOTE_GROUP_COLUMNS, "league_name")
        .agg(count("*").alias("weight"))
    )
    if contenders_only:
        weighted_df = lookup_join(
            _expand_viable_candidates(name_counts_df, weights_df),
            weights_df,
            [*_VOTE_GROUP_COLUMNS, "weight"],
        )
    else:
        weighted_df = lookup_join(name_counts_df, weights_df, _VOTE_GROUP_COLUMNS)
    return (
        fill_missing_label(
            weighted_df, "name", parent_label="league_name", id_column="id"
        )
        .withColumn("votes", expr("n_snapshots * coalesce(weight, 1)"))
        .groupBy("id", "name")
        .agg(
            expr("sum(votes) AS n_votes"),
            expr("sum(IF(is_unnamed, votes, 0)) AS n_unnamed"),
        )
    )


def _expand_viable_candidates(
    name_counts_df: DataFrame, weights_df: DataFrame
) -> DataFrame:
    """Explode each row by ``weight``, pruning weights at which a fallback name cannot win.

    A row's upper bound (``ceiling``) is its vote count at its league's highest weight. The winner
    has at least the largest upper bound, while a fallback has at most the sum of the upper bounds
    of all rows that could vote for it. A fallback therefore cannot win if any of its rows falls
    below its upper bound by more than the difference between those two values (``slack``).
    """
    # Distinct weights sum to at most the league's n rows, so there are fewer than sqrt(2n).
    distinct_weights_df = weights_df.groupBy(*_VOTE_GROUP_COLUMNS).agg(
        collect_set("weight").alias("tiers")
    )
    bounds_df = lookup_join(
        name_counts_df, distinct_weights_df, _VOTE_GROUP_COLUMNS
    ).withColumn("ceiling", expr("n_snapshots * coalesce(array_max(tiers), 1)"))
    may_be_fallback = "is_unnamed OR endswith(name, '(' || id || ')')"
    slack_df = bounds_df.groupBy("id").agg(
        expr(f"sum(IF({may_be_fallback}, ceiling, 0)) - max(ceiling) AS slack")
    )
    return (
        lookup_join(bounds_df, slack_df, "id")
        .withColumn("weight", expr("explode(coalesce(tiers, array(1L)))"))
        .filter("NOT is_unnamed OR ceiling - n_snapshots * weight <= slack")
        .select(*name_counts_df.columns, "weight")
    )
