"""Streaming jobs over ``team_refreshes``, the table of re-fetched team records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from dugout.functions.aggregates import weighted_mode
from dugout.functions.parsing import contains_match
from dugout.functions.sqltext import true_condition_names
from dugout.history.refreshes import TEAM_KEY, get_latest_refreshes
from dugout.operators.contracts import FAILED_RULES, FAILS, PASSES, UINT32
from dugout.operators.joins import flag_match
from dugout.operators.modes import count_values_by_key
from dugout.operators.shape import union_labelled
from dugout.plans.contracts import LINK_PATTERN, NO_LEAGUE
from dugout.plans.keys import LEAGUE_RULE
from dugout.session import cached
from dugout.sources.keyed_table import KeyedTable
from dugout.sources.storage import join_path, output_folder
from dugout.sources.tables import read_table
from dugout.streaming import runner
from dugout.streaming.runner import CATCH_UP, StreamOptions

REQUIRED_COLUMNS = ("id", "season", "name", "team_code", "sport_id", "active", "link")
LATEST_COLUMNS = ("name", "location_name", "venue_id", "parent_org_id", "active")
ROUTES = {"accepted": PASSES, "quarantined": FAILS}

_HOMES_SCHEMA = "team_id bigint, home_location string, n_votes bigint, n_total bigint, changed boolean"


def stream_route_refreshes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Deduplicate and validate incoming records, routing to ``accepted`` or ``quarantined``."""
    out_dir = output_folder(spark, out_dir, "routed-refreshes")
    leagues = read_table(spark, data_dir, "raw_leagues")
    refreshes = runner.read_stream(spark, data_dir, "team_refreshes", options)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = check_refreshes(batch_df, leagues)
        with cached(validated):
            for name, condition in ROUTES.items():
                path = join_path(out_dir, name)
                runner.write_batch_folder(validated.filter(condition), path, batch_id)

    deduplicated = runner.deduplicate_stream(refreshes, "refresh_id", "fetched_at")
    runner.run_stream(deduplicated, route_batch, out_dir, options)

    schema = check_refreshes(refreshes, leagues).schema
    routed = {
        name: runner.read_batch_folders(spark, join_path(out_dir, name), schema)
        for name in ROUTES
    }
    return union_labelled(routed, "route").selectExpr(
        "refresh_id", "id AS team_id", "route", FAILED_RULES
    )


def check_refreshes(refreshes: DataFrame, raw_leagues: DataFrame) -> DataFrame:
    """Add ``failed_rules`` from row-level validation, leaving the input columns unchanged."""
    season = UINT32.convert("season", "string")
    failure_conditions = {
        f"null:{column}": f"{column} IS NULL" for column in REQUIRED_COLUMNS
    } | {
        "type:season": f"season IS NOT NULL AND {season} IS NULL",
        "pattern:link": f"NOT {contains_match('link', LINK_PATTERN)}",
        LEAGUE_RULE: f"league_id <> {NO_LEAGUE} AND NOT is_listed",
    }
    return flag_match(
        refreshes, raw_leagues, {"league_id": "id"}, "is_listed"
    ).selectExpr(
        *refreshes.columns,
        f"sort_array({true_condition_names(failure_conditions)}) AS {FAILED_RULES}",
    )


def stream_latest_teams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain ``latest_teams``: the most recently fetched record for each team and season.

    Late rows are always processed, but an older fetch never overwrites a newer one.
    """
    out_dir = output_folder(spark, out_dir, "latest-teams")
    refreshes = runner.read_stream(spark, data_dir, "team_refreshes", options)
    latest = get_latest_refreshes(refreshes, LATEST_COLUMNS).select(
        *TEAM_KEY, "refresh_id", "fetched_at", "first_fetched_at", *LATEST_COLUMNS
    )
    table = KeyedTable(
        spark, join_path(out_dir, "latest_teams"), latest.schema, TEAM_KEY
    )
    runner.run_stream(latest, table.upsert, out_dir, options)
    return table.read()


def stream_location_modes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain ``home_locations``: the modal location of each team with a refreshed location.

    Counts are initialized from the raw snapshots. ``changed`` is true if the snapshots alone give
    a different location or none. Each micro-batch reads only the buckets containing its teams'
    counts, and rewrites only those teams.
    """
    out_dir = output_folder(spark, out_dir, "location-modes")
    has_id_and_location = "id IS NOT NULL AND location_name IS NOT NULL"
    snapshots = read_table(spark, data_dir, "raw_teams").filter(has_id_and_location)
    initial_counts = count_values_by_key(snapshots, "id", "location_name").withColumn(
        "n_landed", col("n_votes")
    )
    key_columns = ("id", "location_name")
    counts_table = KeyedTable(
        spark,
        join_path(out_dir, "votes"),
        initial_counts.schema,
        key_columns,
        n_buckets=options.table_buckets,
    )
    locations_table = KeyedTable(
        spark,
        join_path(out_dir, "home_locations"),
        StructType.fromDDL(_HOMES_SCHEMA),
        ("team_id",),
    )
    if counts_table.latest_version() is None:
        counts_table.create(initial_counts)

    def update_modes(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = count_values_by_key(batch_df, "id", "location_name").withColumn(
            "n_landed", lit(0)
        )
        with cached(batch_counts):
            # Version n holds the counts before batch n, so a replay starts from the same state.
            prior_counts = counts_table.look_up(batch_counts, batch_id)
            sums = [F.sum(column).alias(column) for column in ("n_votes", "n_landed")]
            totals = (
                prior_counts.unionByName(batch_counts)
                .groupBy(*counts_table.key)
                .agg(*sums)
            )
            locations_table.upsert(
                _compute_home_locations(counts_table.upsert(totals, batch_id + 1)),
                batch_id,
            )

    refreshes = runner.read_stream(spark, data_dir, "team_refreshes", options)
    observations = refreshes.filter(has_id_and_location).select(
        "refresh_id", "fetched_at", "id", "location_name"
    )
    deduplicated = runner.deduplicate_stream(observations, "refresh_id", "fetched_at")
    runner.run_stream(deduplicated, update_modes, out_dir, options)
    return locations_table.read()


def _compute_home_locations(location_counts: DataFrame) -> DataFrame:
    home_location = weighted_mode("location_name", "n_votes")
    return location_counts.groupBy(col("id").alias("team_id")).agg(
        home_location.alias("home_location"),
        F.max("n_votes").alias("n_votes"),
        F.sum("n_votes").alias("n_total"),
        (~home_location.eqNullSafe(weighted_mode("location_name", "n_landed"))).alias(
            "changed"
        ),
    )
