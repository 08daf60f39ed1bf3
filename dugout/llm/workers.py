"""Run this package's array code in the executors' Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from dugout.llm.arrays import bounded_slices
from dugout.sources.storage import stage_file

# Limits the text a task processes at once, as array code uses a dozen or more bytes per input byte.
SLICE_BYTES = 1 << 20

_PACKAGE_DIR = Path(__file__).parents[1]


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the workers, unless they already have it as an archive."""
    name = f"{_PACKAGE_DIR.name}-workers.zip"
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(name) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(path, path.relative_to(_PACKAGE_DIR.parent))
    spark.sparkContext.addPyFile(stage_file(spark, name, buffer.getvalue()))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in slices of bounded size."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(texts, SLICE_BYTES)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    ship_library(SparkSession.active())
    return arrow_udf(apply, return_type)(text)


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most roughly ``max_bytes`` in the ``text`` column."""
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as a stream of Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``bucket`` group. The caller must bound the bucket size."""
    ship_library(df.sparkSession)
    return df.groupBy("bucket").applyInArrow(lambda table: func(table), schema)


def bucket_count(spark: SparkSession, total: int | None, per_bucket: int) -> int:
    """Return the number of buckets needed for ``total``, at least one per shuffle partition."""
    return max(
        -(-(total or 0) // per_bucket),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def hash_bucket(n_buckets: int | Column, *key_cols: Column | str) -> Column:
    """Hash keys uniformly into buckets 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(*key_cols), lit(n_buckets))
