"""Shared streaming utilities: file sources, deduplication and micro-batch execution."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from dugout.errors import DataError
from dugout.sources.storage import (
    empty_table,
    exists,
    join_path,
    scan_or_empty,
    write_table,
)
from dugout.sources.tables import table_ddl, table_path

BATCH = "batch"

_DEDUPLICATION_SALT_BUCKETS = 64


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and bucketing options for a stream.

    ``every`` is the trigger interval, such as ``"1 minute"``; if unset, the stream stops after
    processing all available data. ``max_files`` limits the micro-batch size, with ``max_bytes``
    as the fallback. ``table_buckets`` is the bucket count for newly created lookup tables. A
    micro-batch reads only the buckets containing its keys, so large tables should use thousands.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 * 2**30
    table_buckets: int = 16


CATCH_UP = StreamOptions()


def read_stream(
    spark: SparkSession, data_dir: str, table: str, options: StreamOptions
) -> DataFrame:
    """Read a table in a data directory as a file stream, using its declared schema."""
    if not exists(spark, table_path(data_dir, table)):
        raise DataError(f"there is no table {table} in {data_dir}")
    reader = spark.readStream.schema(table_ddl(table)).option(
        "recursiveFileLookup", True
    )
    if options.max_files:
        reader = reader.option("maxFilesPerTrigger", options.max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", options.max_bytes)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def deduplicate_stream(stream: DataFrame, key: str, time_col: str) -> DataFrame:
    """Deduplicate by ``key`` without a watermark; duplicates must have the same ``time_col``.

    Rows are first deduplicated within salt buckets so that a hot key does not overload one task.
    """
    salted = stream.withColumn(
        "_lane", spark_partition_id() % _DEDUPLICATION_SALT_BUCKETS
    )
    return (
        salted.dropDuplicates([key, time_col, "_lane"])
        .drop("_lane")
        .dropDuplicates([key, time_col])
    )


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    out_dir: str,
    options: StreamOptions,
) -> None:
    """Run a stream, passing each micro-batch's new or updated rows and ID to ``write_batch``."""
    spark = stream.sparkSession

    def write_in_session(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams run in a cloned session with AQE disabled, but batch joins need AQE to
        # handle skew. A union uses the session of its left side, which restores the original.
        write_batch(empty_table(spark, batch_df.schema).union(batch_df), batch_id)

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_in_session)
        .option("checkpointLocation", join_path(out_dir, "checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_batch_folder(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's partition of an append-only table and read it back."""
    return write_table(df, join_path(path, f"{BATCH}={batch_id}"))


def read_batch_folders(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an append-only table, with each row's micro-batch ID in the ``batch`` column."""
    return scan_or_empty(
        spark, path, StructType([*schema, StructField(BATCH, LongType())])
    )
