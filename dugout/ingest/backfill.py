"""Crawl and land a backfill, and reconcile all-sports results with per-sport results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from dugout.ingest.crawl import crawl_plan, read_successful_pages
from dugout.ingest.extract import failed_requests_path
from dugout.ingest.planning import (
    SPORT_SCOPED_DATASETS,
    plan_requests,
    plan_requests_by_sport,
)
from dugout.ingest.scope import FULL_SCOPE, Scope
from dugout.operators.joins import lookup_join
from dugout.operators.shape import union_by_name
from dugout.session import run_concurrently
from dugout.sources.datasets import DATASETS
from dugout.sources.responses import parse_json_records, raise_on_unanswered
from dugout.sources.service import PagedService, Service
from dugout.sources.storage import is_complete, output_folder, write_table
from dugout.sources.tables import read_table, table_path

# Metadata key on a landed table's ``response_id`` column. It holds a digest of the source
# responses and is committed together with the table's rows.
_LANDED_FROM = "landed_from"
_DIGEST = "concat_ws('-', count(*), hex(bit_xor(xxhash64(url, answer_id))))"


def load_backfill_replay_service(spark: SparkSession, data_dir: str | None) -> Service:
    """Return a service that replays the ``backfill_responses`` table in ``data_dir``."""
    if data_dir is None:
        raise ValueError(
            "a backfill needs a service or a data folder with recorded answers"
        )
    return PagedService(read_table(spark, data_dir, "backfill_responses"))


def land_backfill(
    spark: SparkSession,
    service: Service,
    out_dir: str,
    scope: Scope,
    strict: bool = False,
) -> DataFrame:
    """Crawl a scope into ``out_dir``, and sync the raw tables to exactly its successful responses.

    Only URLs without a stored successful response are requested, and only datasets whose responses
    have changed are rewritten. Failed URLs are listed in ``unanswered/DATASET``; strict mode raises
    on them before landing anything. Returns the crawl outcomes.
    """
    outcomes_df = crawl_plan(plan_requests(spark, scope), service, out_dir)
    failed_df = outcomes_df.filter("outcome <> 'ok'")
    pages_df = read_successful_pages(outcomes_df, out_dir)
    if strict:
        raise_on_unanswered(failed_df)
    by_dataset = outcomes_df.filter("outcome = 'ok'").groupBy("dataset")
    digests = dict(by_dataset.agg(expr(_DIGEST)).collect())

    def land_dataset(dataset: str) -> None:
        path = table_path(out_dir, DATASETS[dataset].table)
        in_dataset = col("dataset") == dataset
        write_table(
            failed_df.filter(in_dataset).select("url"),
            failed_requests_path(out_dir, dataset),
        )
        source_metadata = {_LANDED_FROM: digests.get(dataset, "")}
        existing_schema = (
            spark.read.parquet(path).schema if is_complete(spark, path) else []
        )
        if source_metadata not in [field.metadata for field in existing_schema]:
            records_df = parse_json_records(
                pages_df.filter(in_dataset), DATASETS[dataset]
            )
            write_table(records_df.withMetadata("response_id", source_metadata), path)

    run_concurrently(spark, land_dataset, DATASETS)
    return outcomes_df


def reconcile_sport_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    service: Service | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Crawl the yearly listings for all sports combined and per sport, and return the mismatches.

    Records are keyed by dataset, requested season, ID and their own season. ``n_together`` and
    ``n_apart`` are a record's all-sports and per-sport counts, and ``sport_ids`` are the sports
    that listed it. ``n_failed`` counts that year's failed requests, which may explain a mismatch.
    They are listed in ``unanswered/backfill``. Sports are read from ``raw_sports``. If no
    ``service`` is given, ``backfill_responses`` in ``data_dir`` is replayed.
    """
    out_dir = output_folder(spark, out_dir, "backfill")
    scope = replace(scope, sport_id=None)
    sport_plan_df = plan_requests_by_sport(
        read_table(spark, data_dir, "raw_sports"), scope
    )
    plan_df = plan_requests(spark, scope, SPORT_SCOPED_DATASETS).unionByName(
        sport_plan_df
    )
    outcomes_df = crawl_plan(
        plan_df, service or load_backfill_replay_service(spark, data_dir), out_dir
    )
    renames = {"season": "asked_season", "sport_id": "asked_sport_id"}
    join_keys = ["dataset", "asked_season"]
    failed_df = outcomes_df.filter("outcome <> 'ok'").select(
        "dataset", "url", *renames, "outcome"
    )
    failed_df = write_table(
        failed_df.withColumnsRenamed(renames), failed_requests_path(out_dir, "backfill")
    )
    pages_df = read_successful_pages(outcomes_df, out_dir).withColumnsRenamed(renames)

    def extract_record_keys(name: str) -> DataFrame:
        keys = tuple(
            column
            for column in DATASETS[name].columns
            if column.name in ("id", "season")
        )
        df = pages_df.filter(col("dataset") == name)
        spec = replace(DATASETS[name], columns=keys)
        return parse_json_records(df, spec, ["dataset", *renames.values()]).filter(
            "id IS NOT NULL"
        )

    mismatches_df = (
        union_by_name(map(extract_record_keys, SPORT_SCOPED_DATASETS))
        .groupBy(*join_keys, "id", "season")
        .agg(
            expr("count_if(asked_sport_id IS NULL) AS n_together"),
            expr("count(asked_sport_id) AS n_apart"),
            expr("sort_array(collect_set(asked_sport_id)) AS sport_ids"),
        )
        .filter("n_together <> n_apart")
    )
    report_df = lookup_join(
        mismatches_df,
        failed_df.groupBy(*join_keys).count(),
        join_keys,
        nulls_match=True,
    )
    return report_df.selectExpr(
        *mismatches_df.columns, "coalesce(count, 0) AS n_failed"
    )
