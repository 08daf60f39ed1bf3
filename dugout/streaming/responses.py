"""Stream records from incoming API responses into the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from dugout.operators.joins import lookup_join, semi_join, anti_join
from dugout.session import cached, run_concurrently
from dugout.sources import storage
from dugout.sources.datasets import DATASETS
from dugout.sources.keyed_table import KeyedTable
from dugout.sources.responses import (
    get_first_usable_responses,
    parse_json_records,
    judge_responses,
    extract_record_ids,
)
from dugout.sources.storage import join_path, output_folder
from dugout.sources.tables import table_ddl
from dugout.streaming import runner
from dugout.streaming.runner import BATCH, CATCH_UP, StreamOptions

_LEDGER_SCHEMA = (
    "url string, dataset string, response_id bigint, n_records bigint,"
    f" n_ids bigint, min_id bigint, max_id bigint, {BATCH} bigint"
)
_REWRITTEN_BY = "rewritten_by"


def stream_land_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Ingest each URL's lowest-ID valid response exactly once, even if it is late or duplicated.

    Records are written to ``raw/DATASET`` and invalid responses to ``bad_responses``. If a lower
    ID arrives after a higher one, its records replace those already ingested. Returns the
    ``ledger`` table, which tracks the ingested response for each URL.
    """
    out_dir = output_folder(spark, out_dir, "landed-responses")
    ledger = _open_keyed_table(spark, out_dir, "ledger", _LEDGER_SCHEMA, options)
    bad_ids = _open_keyed_table(
        spark, out_dir, "bad_response_ids", "response_id bigint", options
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_records(dataset: str) -> None:
            records = parse_json_records(
                responses.filter(col("dataset") == dataset), DATASETS[dataset]
            )
            runner.write_batch_folder(
                records, join_path(out_dir, "raw", dataset), batch_id
            )
            if stale_batch_ids := [
                stale_id for name, stale_id in stale_batches if name == dataset
            ]:
                _remove_replaced_responses(
                    replaced, out_dir, dataset, stale_batch_ids, batch_id
                )

        validated = judge_responses(batch_df)
        with cached(validated):
            valid = validated.filter("fault IS NULL")
            landed = ledger.look_up(valid, batch_id - 1).selectExpr(
                "url", "struct(*) AS landed"
            )
            responses = lookup_join(get_first_usable_responses(valid), landed, "url")
            responses = responses.filter(
                "landed IS NULL OR response_id < landed.response_id"
            )
            with cached(responses):
                replaced = responses.filter("landed IS NOT NULL").select("landed.*")
                stale_batches = replaced.select("dataset", BATCH).distinct().collect()
                _quarantine_responses(
                    validated.filter("fault IS NOT NULL"), bad_ids, out_dir, batch_id
                )
                run_concurrently(spark, write_records, DATASETS)
                ledger.upsert(_build_ledger_entries(responses, batch_id), batch_id)

    response_stream = runner.read_stream(spark, data_dir, "api_responses", options)
    runner.run_stream(response_stream, ingest_batch, out_dir, options)
    return ledger.read().drop(BATCH)


def read_committed_records(
    spark: SparkSession, out_dir: str, dataset: str
) -> DataFrame:
    """Read a dataset's raw records, excluding those from an uncommitted micro-batch."""
    ledger = _open_keyed_table(
        spark, out_dir, "ledger", _LEDGER_SCHEMA, CATCH_UP
    ).read()
    return semi_join(
        _read_raw_table(spark, out_dir, dataset), ledger, ["response_id", BATCH]
    ).drop(BATCH)


def _read_raw_table(spark: SparkSession, out_dir: str, dataset: str) -> DataFrame:
    empty_responses = storage.empty_table(spark, table_ddl("api_responses"))
    schema = parse_json_records(empty_responses, DATASETS[dataset]).schema
    return runner.read_batch_folders(spark, join_path(out_dir, "raw", dataset), schema)


def _open_keyed_table(
    spark: SparkSession,
    out_dir: str,
    name: str,
    schema_ddl: str,
    options: StreamOptions,
) -> KeyedTable:
    """Open one of the stream's tables, keyed by its first column."""
    schema = StructType.fromDDL(schema_ddl)
    path = join_path(out_dir, name)
    return KeyedTable(
        spark, path, schema, (schema.names[0],), n_buckets=options.table_buckets
    )


def _remove_replaced_responses(
    replaced: DataFrame,
    out_dir: str,
    dataset: str,
    stale_batch_ids: list[int],
    batch_id: int,
) -> None:
    """Rewrite a raw table's ``stale_batch_ids`` partitions without the ``replaced`` responses.

    The remaining records are staged first so that a replay can complete an interrupted rewrite.
    """
    spark = replaced.sparkSession
    staging_dir = join_path(out_dir, "rewrite", dataset)
    records = _read_raw_table(spark, out_dir, dataset).filter(
        col(BATCH).isin(stale_batch_ids)
    )
    staged_path = join_path(staging_dir, f"{_REWRITTEN_BY}={batch_id}")
    if not (
        storage.is_complete(spark, staging_dir) and storage.exists(spark, staged_path)
    ):
        remaining = anti_join(records, replaced, "response_id")
        tagged = remaining.withColumn(_REWRITTEN_BY, lit(batch_id))
        storage.write_table(tagged, staging_dir, partition_by=[_REWRITTEN_BY, BATCH])
    staged = storage.scan_or_empty(spark, staged_path, records.schema)
    for stale_id in stale_batch_ids:
        partition_df = staged.filter(col(BATCH) == stale_id).drop(BATCH)
        runner.write_batch_folder(
            partition_df, join_path(out_dir, "raw", dataset), stale_id
        )


def _build_ledger_entries(responses: DataFrame, batch_id: int) -> DataFrame:
    return responses.withColumn("ids", extract_record_ids()).selectExpr(
        "url",
        "dataset",
        "response_id",
        "n_records",
        "CAST(size(ids) AS BIGINT) AS n_ids",
        "array_min(ids) AS min_id",
        "array_max(ids) AS max_id",
        f"{batch_id}L AS {BATCH}",
    )


def _quarantine_responses(
    invalid: DataFrame, bad_ids: KeyedTable, out_dir: str, batch_id: int
) -> None:
    rejected = invalid.drop("n_records").withColumnRenamed("fault", "reason")
    existing_ids = bad_ids.look_up(rejected, batch_id - 1)
    unseen = anti_join(
        rejected.dropDuplicates(["response_id"]), existing_ids, "response_id"
    )
    written = runner.write_batch_folder(
        unseen, join_path(out_dir, "bad_responses"), batch_id
    )
    bad_ids.upsert(written, batch_id)
