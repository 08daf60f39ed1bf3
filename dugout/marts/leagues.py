"""League and division membership marts, including consistency checks across source tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lag, lead, lit

from dugout.operators.joins import flag_match, lookup_join, anti_join
from dugout.operators.repair import fill_defaults
from dugout.plans.contracts import NO_LEAGUE
from dugout.plans.snapshots import (
    read_team_snapshots,
    read_yearly_snapshots,
    filter_valid_years,
)
from dugout.sources.tables import read_table


def league_size_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile declared and listed team counts for each league and season."""
    key_cols = ["league_id", "season"]
    declared_counts = (
        read_yearly_snapshots(spark, data_dir, "raw_seasons")
        .withColumnRenamed("id", "league_id")
        .filter("league_id IS NOT NULL")
        .groupBy(*key_cols)
        .agg(F.max("num_teams").alias("n_declared"), lit(True).alias("has_calendar"))
    )
    listed_counts = (
        read_yearly_snapshots(spark, data_dir, "raw_teams")
        .filter("league_id IS NOT NULL")
        .groupBy(*key_cols)
        .agg(count_distinct("id").alias("n_listed"))
    )
    verdict_expr = """CASE
        WHEN has_calendar IS NULL THEN 'no_calendar'
        WHEN n_declared IS NULL THEN 'undeclared'
        WHEN n_listed = n_declared THEN 'match'
        WHEN n_listed < n_declared THEN 'too_few'
        ELSE 'too_many'
    END"""
    joined = fill_defaults(
        declared_counts.join(listed_counts, key_cols, "full"), {"n_listed": 0}
    )
    return joined.selectExpr(
        *key_cols, "n_declared", "n_listed", f"{verdict_expr} AS verdict"
    )


def division_membership_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams whose division is unknown, did not exist that season, or was in another league."""
    memberships = (
        read_team_snapshots(spark, data_dir)
        .filter("division_id IS NOT NULL")
        .transform(fill_defaults, {"league_id": NO_LEAGUE})
        .select("team_id", "season", "league_id", "division_id")
    )
    divisions = read_table(spark, data_dir, "raw_divisions").withColumnRenamed(
        "id", "division_id"
    )
    division_seasons = fill_defaults(
        filter_valid_years(divisions), {"league_id": NO_LEAGUE}
    )
    division_leagues = division_seasons.groupBy("division_id", "season").agg(
        F.min("league_id").alias("division_league_id")
    )
    problem_expr = """CASE
        WHEN NOT is_known THEN 'unknown_division'
        WHEN division_league_id IS NULL THEN 'not_that_season'
        ELSE 'other_league'
    END"""
    return (
        anti_join(memberships, division_seasons, ["division_id", "season", "league_id"])
        .distinct()
        .transform(lookup_join, division_leagues, ["division_id", "season"])
        .transform(flag_match, divisions, "division_id", "is_known")
        .selectExpr(
            *memberships.columns, f"{problem_expr} AS problem", "division_league_id"
        )
    )


def league_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, transferred-in, returning, new and departing teams per league and season.

    Teams without a league are grouped under ``NO_LEAGUE``. A team in two leagues counts in both.
    """
    memberships = (
        fill_defaults(read_team_snapshots(spark, data_dir), {"league_id": NO_LEAGUE})
        .select("team_id", "season", "league_id")
        .distinct()
    )
    membership_window = Window.partitionBy("team_id", "league_id").orderBy("season")
    flagged_memberships = memberships.withColumns(
        {
            "stayed": lag("season")
            .over(membership_window)
            .eqNullSafe(col("season") - 1),
            "stays_on": lead("season")
            .over(membership_window)
            .eqNullSafe(col("season") + 1),
        }
    )
    team_window = Window.partitionBy("team_id").orderBy("season")
    new_or_returning = (
        memberships.select("team_id", "season")
        .distinct()
        .withColumn("years_since", col("season") - lag("season").over(team_window))
        # Most teams played the previous year; filtering them out keeps this side of the join small.
        .filter("NOT years_since <=> 1")
        .selectExpr(
            "team_id", "season", "IF(years_since IS NULL, 'new', 'returned') AS entry"
        )
    )
    return (
        lookup_join(flagged_memberships, new_or_returning, ["team_id", "season"])
        .groupBy("league_id", "season")
        .agg(
            expr("count(*) AS n_teams"),
            expr("count_if(stayed) AS n_stayed"),
            expr("count_if(NOT stayed AND entry IS NULL) AS n_moved_in"),
            expr("count_if(entry = 'returned') AS n_returned"),
            expr("count_if(entry = 'new') AS n_new"),
            expr("count_if(NOT stays_on) AS n_leaving"),
        )
    )
