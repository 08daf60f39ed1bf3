"""Compare refreshed team records with the landed records, and upsert them.

Records are keyed by team, season string and league. The latest version is the one with the
greatest ``fetched_at``, with ties broken by arrival order (highest ``refresh_id``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from dugout.functions.aggregates import first_in_order
from dugout.operators.joins import lookup_join, semi_join, anti_join
from dugout.operators.repair import fill_defaults
from dugout.plans.contracts import NO_LEAGUE
from dugout.sources.keyed_table import KeyedTable
from dugout.sources.storage import join_path, output_folder, scan_or_empty, write_table
from dugout.sources.tables import SCHEMAS, read_tables

TEAM_KEY = ("team_id", "season", "league_id")
STORED_COLUMNS = (
    "name",
    "team_code",
    "location_name",
    "sport_id",
    "division_id",
    "venue_id",
    "parent_org_id",
)
COMPARED_COLUMNS = (*STORED_COLUMNS, "active")

_HAS_KEY = "id IS NOT NULL AND season IS NOT NULL"


def refresh_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes between each landed record and its latest refresh.

    If a key has multiple landed rows, a value counts as changed only if it differs from them all.
    """
    tables = read_tables(spark, data_dir, ["raw_teams", "team_refreshes"])
    latest_df = get_latest_refreshes(tables["team_refreshes"], COMPARED_COLUMNS)
    updates_df = latest_df.select(
        *TEAM_KEY, "refresh_id", struct(*COMPARED_COLUMNS).alias("fresh")
    )
    value_pairs = [
        expr(
            f"struct(string({column}) AS old, string(fresh.{column}) AS new) AS {column}"
        )
        for column in COMPARED_COLUMNS
    ]
    return (
        lookup_join(
            select_keyed_teams(tables["raw_teams"]), updates_df, TEAM_KEY, "inner"
        )
        .unpivot([*TEAM_KEY, "refresh_id"], value_pairs, "column_name", "pair")
        .groupBy(
            *TEAM_KEY, "column_name", "refresh_id", col("pair.new").alias("new_value")
        )
        .agg(
            F.min("pair.old").alias("old_value"),
            expr("any(pair.old <=> pair.new) AS is_known"),
        )
        .filter("NOT is_known")
        .select(*TEAM_KEY, "column_name", "refresh_id", "old_value", "new_value")
    )


def upsert_team_refreshes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert ``team_refreshes`` into the team snapshots table, and return the updated table.

    The first run in ``out_dir`` initializes the table from ``raw_teams``. Rows with a null ID or
    season are quarantined under ``keyless``. ``origin`` is ``landed``, ``updated`` or ``inserted``.
    """
    out_dir = output_folder(spark, out_dir, "team-snapshots")
    tables = read_tables(spark, data_dir, ["raw_teams", "team_refreshes"])
    raw_df = tables["raw_teams"]
    refreshes_df = tables["team_refreshes"]
    target = team_snapshots(spark, out_dir)
    if target.latest_version() is None:
        write_table(
            raw_df.filter(f"NOT ({_HAS_KEY})"),
            join_path(out_dir, "keyless", "raw_teams"),
        )
        target.create(_build_initial_snapshots(raw_df))
    _quarantine_null_keys(refreshes_df, join_path(out_dir, "keyless", "team_refreshes"))
    merge_refreshes(target, refreshes_df)
    return target.read().drop("fetched_at")


def team_snapshots(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Open the table that ``upsert_team_refreshes`` maintains in ``out_dir``."""
    columns_ddl = ", ".join(
        f"{name} {SCHEMAS['raw_teams'][name]}" for name in STORED_COLUMNS
    )
    schema = StructType.fromDDL(
        f"team_id bigint, season string, league_id bigint, {columns_ddl},"
        " origin string, refresh_id bigint, fetched_at timestamp"
    )
    return KeyedTable(spark, join_path(out_dir, "team_snapshots"), schema, TEAM_KEY)


def merge_refreshes(target: KeyedTable, refreshes_df: DataFrame) -> None:
    """Upsert the refreshes that are newer than the stored rows, in a single commit.

    The merge is idempotent, and its result does not depend on how refreshes are batched or ordered.
    """
    latest_df = get_latest_refreshes(refreshes_df, STORED_COLUMNS)
    existing_df = semi_join(
        target.read(), select_keyed_teams(refreshes_df), TEAM_KEY
    ).selectExpr(*TEAM_KEY, "origin", "struct(fetched_at, refresh_id) AS held")
    # Landed rows have a null fetched_at, which sorts before any timestamp.
    newer_df = lookup_join(latest_df, existing_df, TEAM_KEY).filter(
        "held IS NULL OR held < struct(fetched_at, refresh_id)"
    )
    origin = expr("IF(origin IN ('landed', 'updated'), 'updated', 'inserted')")
    target.upsert(newer_df.withColumn("origin", origin))


def get_latest_refreshes(refreshes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest version and ``first_fetched_at`` per key. Supports streaming input."""
    latest = F.max(struct("fetched_at", "refresh_id", *columns)).alias("latest")
    return (
        select_keyed_teams(refreshes_df)
        .groupBy(*TEAM_KEY)
        .agg(latest, F.min("fetched_at").alias("first_fetched_at"))
        .select(*TEAM_KEY, "latest.*", "first_fetched_at")
    )


def select_keyed_teams(teams_df: DataFrame) -> DataFrame:
    """Drop team records with a null ID or season, and normalize the key to ``TEAM_KEY``."""
    keyed_df = teams_df.filter(_HAS_KEY).withColumnRenamed("id", "team_id")
    return fill_defaults(keyed_df, {"league_id": NO_LEAGUE})


def _quarantine_null_keys(refreshes_df: DataFrame, path: str) -> None:
    """Append distinct null-key refreshes to the quarantine table, skipping any already there."""
    spark = refreshes_df.sparkSession
    null_key_df = refreshes_df.filter(f"NOT ({_HAS_KEY})").distinct()
    quarantined_df = scan_or_empty(spark, path, null_key_df.schema)
    anti_join(null_key_df, quarantined_df, "refresh_id").write.mode("append").parquet(
        path
    )


def _build_initial_snapshots(raw_teams_df: DataFrame) -> DataFrame:
    by_key = select_keyed_teams(raw_teams_df).groupBy(*TEAM_KEY)
    return by_key.agg(first_in_order(STORED_COLUMNS).alias("row")).selectExpr(
        *TEAM_KEY,
        "row.*",
        "'landed' AS origin",
        "CAST(NULL AS BIGINT) AS refresh_id",
        "CAST(NULL AS TIMESTAMP) AS fetched_at",
    )
