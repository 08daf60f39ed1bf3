"""Backfill the seasons that are missing from the history in the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from dugout.functions.urls import request_url
from dugout.history.intervals import season_coverage_gaps
from dugout.ingest.crawl import crawl_plan, read_successful_pages
from dugout.ingest.scope import FULL_SCOPE, Scope
from dugout.operators.joins import lookup_join, semi_join
from dugout.operators.shape import union_by_name
from dugout.plans.builds import VARIANT_COLUMNS
from dugout.session import run_concurrently
from dugout.sources.datasets import DATASETS, FIRST_YEARS
from dugout.sources.responses import parse_json_records
from dugout.sources.service import Service
from dugout.sources.storage import output_folder, stage
from dugout.sources.tables import SCHEMAS, table_path

_DATASET_SEASON_KEY = ["dataset", "season"]


def plan_refetch_requests(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """List the single-season requests that could fill coverage gaps in the raw tables.

    ``n_missing_ids`` counts the leagues, divisions or teams that appear before and after that
    season but not in it. ``url`` is null for a season outside the dataset's range, which the API
    does not serve. ``fill_coverage_gaps`` executes the plan.
    """
    plan = _plan_gap_requests(_find_coverage_gaps(spark, data_dir), scope)
    return plan.select("dataset", "url", "season", "n_missing_ids")


def fill_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    out_dir: str | None = None,
    *,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Refetch the seasons with coverage gaps and append only the missing rows to the raw tables.

    Responses go to a separate store in ``out_dir``, because the original crawl's cache never
    expires. Snapshots that conflict with their division or team (e.g. on the active flag) are
    skipped, so previously valid rows stay valid. The job is idempotent. Returns the plan with each
    request's ``outcome`` and ``n_filled_ids``. The raw tables must be directories, as landed.
    """
    store_dir = output_folder(spark, out_dir, "refetch")
    gaps = stage(_find_coverage_gaps(spark, data_dir), "holes")
    plan = stage(_plan_gap_requests(gaps, scope), "refetch-plan")
    outcomes = crawl_plan(plan.filter("url IS NOT NULL"), service, store_dir)
    pages = read_successful_pages(outcomes, store_dir).drop("season")
    pages = lookup_join(pages, plan.selectExpr("url", "season AS asked"), "url")

    def backfill_dataset(dataset: str) -> DataFrame:
        path = table_path(data_dir, DATASETS[dataset].table)
        dataset_filter = col("dataset") == dataset
        existing_rows = spark.read.parquet(path)
        records = parse_json_records(
            pages.filter(dataset_filter), DATASETS[dataset], ["dataset", "asked"]
        )
        records = records.filter("season = string(asked)")
        new_rows = semi_join(
            records, gaps.filter(dataset_filter), {"id": "id", "asked": "season"}
        )
        if dataset in VARIANT_COLUMNS:
            known_variants = existing_rows.select(*VARIANT_COLUMNS[dataset]).distinct()
            new_rows = lookup_join(
                new_rows,
                known_variants,
                known_variants.columns,
                "left_semi",
                nulls_match=True,
            )
        new_rows = stage(new_rows, "fills")
        if not new_rows.isEmpty():
            aligned_rows = existing_rows.limit(0).unionByName(
                new_rows.select(*existing_rows.columns)
            )
            aligned_rows.write.mode("append").parquet(path)
        return new_rows.selectExpr("dataset", "asked AS season", "id")

    filled = union_by_name(
        run_concurrently(spark, backfill_dataset, FIRST_YEARS).values()
    )
    counts = filled.groupBy(*_DATASET_SEASON_KEY).agg(
        count_distinct("id").alias("n_filled_ids")
    )
    report = plan.join(outcomes.select("url", "outcome"), "url", "left").join(
        counts, _DATASET_SEASON_KEY, "left"
    )
    return report.selectExpr(
        *_DATASET_SEASON_KEY,
        "url",
        "outcome",
        "n_missing_ids",
        "coalesce(n_filled_ids, 0) AS n_filled_ids",
    )


def _find_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_coverage_gaps(spark, data_dir).selectExpr(
        "IF(entity = 'league', 'seasons', entity || 's') AS dataset",
        "entity || 's' AS endpoint",
        "id",
        "explode(sequence(gap_start, gap_end)) AS season",
    )


def _plan_gap_requests(gaps: DataFrame, scope: Scope) -> DataFrame:
    is_in_scope = lit(False)
    for dataset in FIRST_YEARS:
        is_in_scope |= (col("dataset") == dataset) & scope.covers_year(dataset)
    # A parameter with a null value is not sent.
    params = f"""array(
        (IF(dataset = 'seasons', 'seasons', 'season'), string(season)),
        ('hydrate', IF(dataset = 'seasons', 'schedule', NULL)),
        ('sportId', string(nullif({scope.sport_id or 0:d}, 0))))"""
    return (
        gaps.groupBy(*_DATASET_SEASON_KEY, "endpoint")
        .agg(count("*").alias("n_missing_ids"))
        .withColumn("params", expr(params).cast(SCHEMAS["api_requests"]["params"]))
        .withColumn("url", when(is_in_scope, request_url()))
    )
