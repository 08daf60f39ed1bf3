"""Parquet storage helpers for the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


def join_path(base_path: str, *parts: str) -> str:
    """Join parts of a path or URI with slashes."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without that setting; it then gets a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = join_path(tempfile.gettempdir(), "dugout")
    return join_path(root, f"{purpose}-{uuid.uuid4().hex}")


def output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return ``out_dir`` if provided, otherwise a new scratch directory path for the job."""
    return str(out_dir) if out_dir else scratch_folder(spark, job)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def stage(rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` to shared storage to truncate lineage and survive executor loss.

    Each call writes to a new directory, which is deleted when the application exits.
    """
    staging_dir = scratch_folder(rows.sparkSession, purpose)
    staged_df = write_table(rows, staging_dir, partition_by)
    file_system, hadoop_path = _locate(rows.sparkSession, staging_dir)
    file_system.deleteOnExit(hadoop_path)
    return staged_df


def stage_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file to shared storage, deleted on application exit, and return its path."""
    staging_dir = scratch_folder(spark, "files")
    file_system, hadoop_path = _locate(spark, join_path(staging_dir, name))
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path.getParent())
    return join_path(staging_dir, name)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def scan_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a directory with a ``_SUCCESS`` commit marker."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path) or exists(
        spark, join_path(path, SUCCESS_MARKER)
    )


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def _locate(spark: SparkSession, path: str):
    # PySpark has no file system API. Hadoop's supports every URI scheme that Spark can write to.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
