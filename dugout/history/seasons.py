"""Incrementally load a season into the team history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import StructType

from dugout.operators.joins import lookup_join, semi_join, anti_join
from dugout.operators.modes import impute_by_mode, mode_non_null
from dugout.operators.repair import fill_defaults
from dugout.operators.shape import union_labelled
from dugout.plans.contracts import NO_LEAGUE
from dugout.sources.datasets import CURRENT_SEASON
from dugout.sources.keyed_table import KeyedTable
from dugout.sources.storage import join_path, output_folder, stage
from dugout.sources.tables import read_table, table_ddl


def append_new_season(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Append one season of ``raw_teams`` to the history table, and return the changed rows.

    The first run in ``out_dir`` initializes the history from all other seasons. New rows are
    returned as ``insert``. They can also change a team's most frequent location, so existing
    rows whose imputed location changes are returned as ``update``.
    """
    history = open_team_history(spark, output_folder(spark, out_dir, "team-history"))
    raw_teams_df = read_table(spark, data_dir, "raw_teams")
    is_new_season = col("season").eqNullSafe(str(season))
    if history.latest_version() is None:
        history.create(build_history(raw_teams_df.filter(~is_new_season)))
    return load_season(history, raw_teams_df.filter(is_new_season)).selectExpr(
        "id AS team_id",
        "season",
        "league_id",
        "action",
        "old_location",
        "location_name",
    )


def open_team_history(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Open the history table that ``append_new_season`` maintains in ``out_dir``.

    ``is_filled`` flags rows whose source location was null. Flagged rows for the same team and
    season are always updated together, so they share a key.
    """
    schema = StructType.fromDDL(f"{table_ddl('raw_teams')}, is_filled boolean")
    path = join_path(out_dir, "team_history")
    return KeyedTable(spark, path, schema, key=("id", "season", "is_filled"))


def build_history(raw_teams_df: DataFrame) -> DataFrame:
    """Build the full history. The result matches loading each season incrementally."""
    return impute_by_mode(_build_history_rows(raw_teams_df), "id", "location_name")


def load_season(history: KeyedTable, raw_teams_df: DataFrame) -> DataFrame:
    """Insert snapshots for new (team, season) pairs, and update the imputed locations they affect.

    Only stored rows for the incoming teams are processed, and only changed rows are written.
    """
    incoming_df = _build_history_rows(raw_teams_df)
    existing_df = stage(semi_join(history.read(), incoming_df, "id"), "stored-teams")
    new_df = anti_join(incoming_df, existing_df, ["id", "season"])

    observed_df = existing_df.unionByName(new_df).filter("NOT is_filled")
    modes_df = mode_non_null(observed_df, "id", "location_name").withColumnRenamed(
        "location_name", "home"
    )
    candidates_df = union_labelled(
        {"insert": new_df, "update": existing_df.filter("is_filled")}, "action"
    )
    changes_df = (
        lookup_join(candidates_df, modes_df, "id")
        .filter("action = 'insert' OR NOT location_name <=> home")
        .withColumn("old_location", expr("IF(action = 'update', location_name, NULL)"))
        .withColumn("location_name", expr("IF(is_filled, home, location_name)"))
    )
    changes_df = stage(changes_df.drop("home"), "season-changes")
    history.upsert(changes_df)
    return changes_df


def _build_history_rows(raw_teams_df: DataFrame) -> DataFrame:
    teams_df = fill_defaults(
        raw_teams_df.filter("id IS NOT NULL"), {"league_id": NO_LEAGUE}
    )
    return teams_df.withColumn("is_filled", isnull("location_name"))
