"""Audit reports for repairs: changed values, dropped rows and the counts behind chosen values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, max_by, struct

from dugout.functions.sqltext import literal
from dugout.operators.joins import lookup_join
from dugout.operators.modes import count_values_by_key, flag_modes
from dugout.plans.calendars import REPAIR_KINDS, repair_calendars, typed_calendars
from dugout.plans.contracts import DATE_ORDER
from dugout.plans.division_names import count_name_votes
from dugout.sources.tables import read_table, read_tables


def calendar_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each date ordering constraint per sport, before and after repairs.

    A constraint involving a null date evaluates to unknown and is not a violation.
    """
    constraints = dict(enumerate(DATE_ORDER))
    typed_df = typed_calendars(read_table(spark, data_dir, "raw_seasons"))
    pre_repair_df = typed_df.selectExpr(
        "*", *(f"{constraint} AS held_{i}" for i, constraint in constraints.items())
    )
    count_exprs = {
        constraint: f"array(count_if(NOT held_{i}), count_if(NOT {constraint}), count_if(({constraint}) IS NULL))"
        for i, constraint in constraints.items()
    }
    return (
        repair_calendars(pre_repair_df)
        .groupBy("sport_id")
        .agg(
            count("*").alias("n_rows"),
            *(expr(sql).alias(constraint) for constraint, sql in count_exprs.items()),
        )
        .unpivot(["sport_id", "n_rows"], None, "term", "tally")
        .selectExpr(
            "sport_id",
            "term",
            "n_rows",
            "tally[0] AS n_false_before",
            "tally[1] AS n_false_after",
            "tally[2] AS n_unknown_after",
        )
    )


def season_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every calendar value that repairs fill or change, with old and new values as strings."""
    typed_df = typed_calendars(read_table(spark, data_dir, "raw_seasons"))
    repaired_df = repair_calendars(typed_df.withColumn("old", struct(*REPAIR_KINDS)))
    stack_args = [
        f"{literal(column)}, {literal(kind)}, string(old.{column}), string({column})"
        for column, kind in REPAIR_KINDS.items()
    ]
    return repaired_df.selectExpr(
        "league_id",
        "season",
        "sport_id",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, repair, old_value, new_value)",
    ).filter("NOT old_value <=> new_value")


def dropped_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report league seasons with rows dropped because of a null game or team count.

    When all rows are dropped, ``n_teams_affected`` counts the teams left without a calendar.
    """
    raw_dfs = read_tables(spark, data_dir, ["raw_seasons", "raw_teams"])
    key_columns = ["league_id", "season"]
    dropped_counts_df = (
        raw_dfs["raw_seasons"]
        .withColumnRenamed("id", "league_id")
        .groupBy(*key_columns)
        .agg(
            expr("count_if(num_games IS NULL OR num_teams IS NULL) AS n_dropped"),
            expr("count_if(num_games IS NULL) AS n_no_games"),
            expr("count_if(num_teams IS NULL) AS n_no_teams"),
            expr("count(num_games, num_teams) AS n_left"),
        )
        .filter("n_dropped > 0")
    )
    team_counts_df = (
        raw_dfs["raw_teams"]
        .groupBy(*key_columns)
        .agg(count_distinct("id").alias("n_teams"))
    )
    n_affected = expr("IF(n_left > 0, 0, coalesce(n_teams, 0))")
    return (
        lookup_join(dropped_counts_df, team_counts_df, key_columns)
        .withColumn("n_teams_affected", n_affected)
        .drop("n_teams")
    )


def division_name_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each division's candidate names and vote counts, flagging those with the most votes."""
    raw_dfs = read_tables(spark, data_dir, ["raw_divisions", "raw_leagues"])
    votes_df = count_name_votes(raw_dfs["raw_divisions"], raw_dfs["raw_leagues"])
    return flag_modes(votes_df, "id").selectExpr(
        "id AS division_id", "name AS candidate", "n_votes", "n_unnamed", "wins"
    )


def team_home_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's most frequent location, its frequency, and the number of nulls to impute.

    ``n_tied`` counts the locations tied for the highest frequency, including the selected one.
    """
    location_counts_df = count_values_by_key(
        read_table(spark, data_dir, "raw_teams"), "id", "location_name"
    )
    # Group locations by frequency (``tier``); null locations are assigned tier 0.
    frequency_groups_df = location_counts_df.groupBy(
        "id", expr("IF(location_name IS NULL, 0, n_votes) AS tier")
    ).agg(
        F.min("location_name").alias("lowest"),
        count("location_name").alias("n_locations"),
        F.sum("n_votes").alias("n_rows"),
    )
    return frequency_groups_df.groupBy(col("id").alias("team_id")).agg(
        max_by("lowest", "tier").alias("home_location"),
        F.max("tier").alias("n_votes"),
        max_by("n_locations", "tier").alias("n_tied"),
        F.sum("n_locations").alias("n_locations"),
        expr("sum(IF(tier = 0, n_rows, 0)) AS n_missing"),
    )
