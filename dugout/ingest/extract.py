"""Extract the five listings from ``api_responses`` into flat raw tables.

Only the usable response with the lowest ID is kept per URL, so retries and redeliveries never
duplicate a listing. Duplicate records returned by the service itself are preserved. Each job writes
``raw_DATASET.parquet``, lists the URLs without a usable response in ``unanswered/DATASET``, and
returns the landed rows. Strict mode raises on such URLs before landing anything.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, isnotnull, when

from dugout.ingest.scope import FULL_SCOPE, Scope
from dugout.operators.repeats import split_duplicates
from dugout.operators.shape import union_by_name, union_labelled
from dugout.session import run_concurrently
from dugout.sources.datasets import DATASETS
from dugout.sources.responses import (
    get_first_usable_responses,
    parse_json_records,
    judge_responses,
    raise_on_unanswered,
)
from dugout.sources.storage import join_path, output_folder, stage, write_table
from dugout.sources.tables import read_table, table_path

_REQUIRED_COLUMNS = ("url", "response_id", "endpoint", "status", "body")


def extract_sports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = FULL_SCOPE,
    strict: bool = False,
) -> DataFrame:
    """Extract the sports listing, plus the sports that must be requested by ID."""
    return _extract_dataset("sports", spark, data_dir, out_dir, scope, strict)


def extract_leagues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = FULL_SCOPE,
    strict: bool = False,
) -> DataFrame:
    """Extract the league listing."""
    return _extract_dataset("leagues", spark, data_dir, out_dir, scope, strict)


def extract_seasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = FULL_SCOPE,
    strict: bool = False,
) -> DataFrame:
    """Extract every league's yearly calendars from the large multi-year responses."""
    return _extract_dataset("seasons", spark, data_dir, out_dir, scope, strict)


def extract_divisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = FULL_SCOPE,
    strict: bool = False,
) -> DataFrame:
    """Extract the yearly division listings, whose schemas vary, into one table."""
    return _extract_dataset("divisions", spark, data_dir, out_dir, scope, strict)


def extract_teams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = FULL_SCOPE,
    strict: bool = False,
) -> DataFrame:
    """Extract the yearly team listings, whose schemas vary, into one table."""
    return _extract_dataset("teams", spark, data_dir, out_dir, scope, strict)


def _extract_dataset(
    dataset: str,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    scope: Scope,
    strict: bool,
) -> DataFrame:
    responses_df = read_table(spark, data_dir, "api_responses")
    out_dir = output_folder(spark, out_dir, f"extract-{dataset}")
    return extract_datasets(
        responses_df, [dataset], out_dir, scope=scope, strict=strict
    )[dataset]


def extract_datasets(
    responses_df: DataFrame,
    datasets: Iterable[str],
    out_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Land datasets from one scan of the response log. ``scope`` sets years, sport and fields."""
    staged_dfs = _stage_responses(
        responses_df, {name: scope.covers(name) for name in datasets}
    )

    def land_dataset(dataset: str) -> DataFrame:
        failed_df = staged_dfs[dataset].filter("response_id IS NULL").select("url")
        failed_df = write_table(failed_df, failed_requests_path(out_dir, dataset))
        if strict:
            raise_on_unanswered(failed_df)
        records_df = parse_json_records(staged_dfs[dataset], DATASETS[dataset])
        return write_table(records_df, table_path(out_dir, DATASETS[dataset].table))

    return run_concurrently(responses_df.sparkSession, land_dataset, staged_dfs)


def failed_requests_path(out_dir: str, dataset: str) -> str:
    """Return the output path for a dataset's URLs that have no usable response."""
    return join_path(out_dir, "unanswered", dataset)


def extract_by_sport(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Extract the division and team listings that were requested per sport.

    Full records are written to ``by_sport/DATASET/asked_sport_id=ID``, for the scope's sport if
    set and for every sport otherwise. The result contains the columns common to both datasets.
    """
    out_dir = output_folder(spark, out_dir, "extract-by-sport")
    sport_filter = (
        col("sport_id") == scope.sport_id if scope.sport_id else isnotnull("sport_id")
    )
    filters = {
        dataset: (col("dataset") == dataset) & sport_filter & scope.covers_year(dataset)
        for dataset in ("divisions", "teams")
    }
    request_cols = {"asked_sport_id": col("sport_id"), "asked_season": col("season")}
    responses_df = read_table(spark, data_dir, "api_responses").withColumns(
        request_cols
    )
    staged_dfs = _stage_responses(responses_df, filters, keep=request_cols)

    def land_dataset(dataset: str) -> DataFrame:
        # Rebalance for reasonably sized files per sport, while splitting large sports across tasks.
        rebalanced_df = staged_dfs[dataset].hint("rebalance", "asked_sport_id")
        records_df = parse_json_records(
            rebalanced_df, DATASETS[dataset], keep=request_cols
        )
        path = join_path(out_dir, "by_sport", dataset)
        return write_table(records_df, path, partition_by=["asked_sport_id"]).select(
            "response_id", "record_no", *request_cols, "id", "name", "link", "league_id"
        )

    return union_labelled(run_concurrently(spark, land_dataset, staged_dfs), "dataset")


def _stage_responses(
    responses_df: DataFrame, filters: Mapping[str, Column], keep: Iterable[str] = ()
) -> dict[str, DataFrame]:
    """Return each dataset's matching URLs with their first usable response, or nulls if none."""
    datasets = array_compact(
        array(*(when(cond, name) for name, cond in filters.items()))
    )
    matched_df = responses_df.filter(reduce(or_, filters.values())).select(
        explode(datasets).alias("dataset"), *_REQUIRED_COLUMNS, *keep
    )
    # Most URLs were requested once and need no deduplication, so avoid shuffling their bodies.
    keys = ["dataset", "url"]
    unique_df, duplicates_df = map(judge_responses, split_duplicates(matched_df, keys))
    masked_cols = [
        f"IF(fault IS NULL, {c}, NULL) AS {c}"
        for c in matched_df.columns
        if c not in keys
    ]
    deduped_df = union_by_name(
        [
            unique_df.selectExpr(*keys, *masked_cols),
            get_first_usable_responses(duplicates_df, keys),
        ]
    )
    staged_df = stage(deduped_df, "answers", partition_by=["dataset"])
    return {name: staged_df.filter(col("dataset") == name) for name in filters}
