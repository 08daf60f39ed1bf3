"""Gaps-and-islands analysis of yearly snapshots: unchanged intervals and missing years."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lead, row_number

from dugout.functions.aggregates import first_in_order
from dugout.operators.shape import union_labelled
from dugout.operators.timelines import collapse_consecutive_years
from dugout.plans.snapshots import read_team_snapshots, read_yearly_snapshots
from dugout.session import run_concurrently

TEAM_STATE_COLUMNS = ("team_name", "league_id", "venue_id", "parent_org_id")
YEARLY_TABLES = {
    "league": "raw_seasons",
    "division": "raw_divisions",
    "team": "raw_teams",
}


def team_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse team snapshots into SCD Type 2 intervals over name, league, venue and parent.

    A missing year ends an interval. Multiple snapshots in one year are deduplicated to the first,
    ordered by ``TEAM_STATE_COLUMNS``.
    """
    states_df = (
        read_team_snapshots(spark, data_dir)
        .withColumnRenamed("name", "team_name")
        .groupBy("team_id", "season")
        .agg(first_in_order(TEAM_STATE_COLUMNS).alias("state"))
        .select("team_id", "season", "state.*")
    )
    window = Window.partitionBy("team_id").orderBy("first_season")
    return collapse_consecutive_years(
        states_df, ["team_id"], TEAM_STATE_COLUMNS
    ).select(
        "team_id",
        row_number().over(window).alias("version"),
        "first_season",
        "last_season",
        *TEAM_STATE_COLUMNS,
        lead("first_season").over(window).isNull().alias("is_latest"),
    )


def season_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing years within the history of each league, division and team.

    ``years_before`` is the number of consecutive years present immediately before the gap.
    """

    def read_years(entity: str) -> DataFrame:
        return read_yearly_snapshots(spark, data_dir, YEARLY_TABLES[entity]).select(
            "id", "season"
        )

    df = union_labelled(run_concurrently(spark, read_years, YEARLY_TABLES), "entity")
    islands_df = collapse_consecutive_years(
        df.filter("id IS NOT NULL").distinct(), ["entity", "id"]
    )
    window = Window.partitionBy("entity", "id").orderBy("first_season")
    return islands_df.select(
        "entity",
        "id",
        expr("last_season + 1 AS gap_start"),
        (lead("first_season").over(window) - 1).alias("gap_end"),
        expr("last_season - first_season + 1 AS years_before"),
    ).filter("gap_end IS NOT NULL")
