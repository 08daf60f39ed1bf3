"""Land only the missing datasets, so that an interrupted run can safely be restarted."""

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.sqltext import literal
from dugout.ingest.extract import extract_datasets, failed_requests_path
from dugout.ingest.scope import FULL_SCOPE, Scope
from dugout.operators.shape import union_labelled
from dugout.session import run_concurrently
from dugout.sources.datasets import DATASETS
from dugout.sources.responses import raise_on_unanswered
from dugout.sources.storage import is_complete, output_folder
from dugout.sources.tables import read_table, table_path


def land_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = FULL_SCOPE,
    strict: bool = False,
) -> DataFrame:
    """Land the five raw tables in ``out_dir`` and return a summary of them.

    Returns one row per dataset: its ``action`` (``kept`` or ``landed``), row count and id stats.
    """
    out_dir = output_folder(spark, out_dir, "landing")
    landed = land_missing_datasets(spark, data_dir, out_dir, scope=scope, strict=strict)

    def summarize_dataset(dataset: str) -> DataFrame:
        return read_table(spark, out_dir, DATASETS[dataset].table).selectExpr(
            f"{literal('landed' if dataset in landed else 'kept')} AS action",
            "count(*) AS n_rows",
            "count(DISTINCT id) AS n_ids",
            "min(id) AS min_id",
            "max(id) AS max_id",
        )

    return union_labelled(
        run_concurrently(spark, summarize_dataset, DATASETS), "dataset"
    )


def land_missing_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    strict: bool = False,
) -> list[str]:
    """Extract the datasets that are missing or incomplete in ``out_dir`` and return their names.

    Complete datasets are skipped. Strict mode raises on URLs without a usable response, including
    those reported by an earlier non-strict run.
    """
    missing = missing_datasets(spark, out_dir)
    if strict:
        for report_path in (
            failed_requests_path(out_dir, name)
            for name in DATASETS
            if name not in missing
        ):
            if is_complete(spark, report_path):
                raise_on_unanswered(spark.read.parquet(report_path))
    if missing:
        responses = read_table(spark, data_dir, "api_responses")
        extract_datasets(responses, missing, out_dir, scope=scope, strict=strict)
    return missing


def missing_datasets(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the datasets whose raw table is missing or was never committed."""
    return [
        name
        for name, dataset in DATASETS.items()
        if not is_complete(spark, table_path(data_dir, dataset.table))
    ]
