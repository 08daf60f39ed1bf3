"""End-to-end ETL that plans its own API requests, plus the yearly season rollover.

The output directory holds the crawl store, the raw tables and the curated tables. Rerunning with
the same directory resumes an interrupted run and never refetches a stored URL.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, expr, when

from dugout.curation.pipeline import curate_raw_tables
from dugout.curation.publish import curated_path
from dugout.ingest.backfill import land_backfill, load_backfill_replay_service
from dugout.ingest.scope import FULL_SCOPE, Scope
from dugout.operators.changes import diff_tables
from dugout.operators.shape import union_labelled
from dugout.plans.builds import BUILDS, TABLES, LeagueRepairOptions
from dugout.plans.contracts import CONTRACTS
from dugout.session import run_concurrently
from dugout.sources.datasets import RAW_TABLES
from dugout.sources.service import Service
from dugout.sources.storage import is_complete, join_path, output_folder, write_table


def etl_live_run(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    *,
    service: Service | None = None,
    scope: Scope = FULL_SCOPE,
    repairs: LeagueRepairOptions | None = None,
    strict: bool = False,
) -> DataFrame:
    """Plan the requests, crawl the service, land five datasets and curate seven tables.

    If ``service`` is omitted, ``backfill_responses`` is replayed from ``data_dir``. Each table's
    counts start with its dataset's total and failed requests; a rerun retries only the failed
    ones. Strict mode raises on failed requests, invalid rows and unknown leagues.
    """
    out_dir = output_folder(spark, out_dir, "etl")
    service = service or load_backfill_replay_service(spark, data_dir)
    outcomes = land_backfill(spark, service, out_dir, scope, strict)
    stage_counts = curate_raw_tables(
        spark, out_dir, repairs or LeagueRepairOptions(scope.current_season), strict
    )
    target_tables = [
        when(col("dataset") == RAW_TABLES[BUILDS[t].inputs[0]].name, t) for t in TABLES
    ]
    request_counts = (
        outcomes.withColumn("table_name", explode(array_compact(array(*target_tables))))
        .groupBy("table_name")
        .agg(
            expr("count(*) AS n_requests"),
            expr("count_if(outcome <> 'ok') AS n_failed"),
        )
    )
    return request_counts.join(stage_counts, "table_name", "right").fillna(0)


def etl_season_rollover(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    *,
    service: Service | None = None,
    scope: Scope = FULL_SCOPE,
    repairs: LeagueRepairOptions | None = None,
    strict: bool = False,
) -> DataFrame:
    """Finish loading the current season, roll over to the next, and return the changed rows.

    Only new URLs are fetched, and the output matches a fresh run for the next season. The finished
    season's tables are archived in ``past/YEAR/curated``, so repeating the rollover returns the
    same diff. Each row is identified by its table, its first key column (``entity_id``), its
    ``season`` and its remaining key column (``other_id``).
    """
    out_dir = output_folder(spark, out_dir, "etl")
    archive_dir = join_path(out_dir, "past", str(scope.current_season))
    repairs = repairs or LeagueRepairOptions(scope.current_season)
    options = {
        "service": service or load_backfill_replay_service(spark, data_dir),
        "strict": strict,
    }

    def archive_table(table: str) -> None:
        write_table(
            spark.read.parquet(curated_path(out_dir, table)),
            curated_path(archive_dir, table),
        )

    def diff_against_archive(table: str) -> DataFrame:
        old_df, new_df = (
            spark.read.parquet(curated_path(root, table))
            for root in (archive_dir, out_dir)
        )
        entity_col, *remaining_cols = key_cols = CONTRACTS[table].primary_key
        other_col = next(
            (column for column in remaining_cols if column != "season"), "NULL"
        )
        diff_df = diff_tables(old_df, new_df, key_cols)
        return diff_df.selectExpr(
            f"{entity_col} AS entity_id",
            f"bigint({'season' if 'season' in key_cols else 'NULL'}) AS season",
            f"bigint({other_col}) AS other_id",
            *diff_df.columns[len(key_cols) :],
        )

    if not all(
        is_complete(spark, curated_path(archive_dir, table)) for table in TABLES
    ):
        etl_live_run(spark, out_dir=out_dir, scope=scope, repairs=repairs, **options)
        run_concurrently(spark, archive_table, TABLES)
    scope = scope.moved_on()
    repairs = replace(repairs, current_season=scope.current_season)
    etl_live_run(spark, out_dir=out_dir, scope=scope, repairs=repairs, **options)
    return union_labelled(
        run_concurrently(spark, diff_against_archive, TABLES), "table_name"
    )
