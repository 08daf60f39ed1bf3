"""Helpers to read corpus tables and join results computed on narrow rows back to full documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, struct, xxhash64

from dugout.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir``, with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def total_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, plus one byte per row."""
    return docs.select(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 0


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and text hash, since ids can be null or duplicated."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def nest_rows_with_key(docs: DataFrame, *key_cols: Column) -> DataFrame:
    """Select the key columns and nest each row in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_cols, struct("*").alias("row"))
