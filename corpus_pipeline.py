"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the ``documents``
schema. Each output is materialized as Parquet and read back, so losing an executor recomputes at
most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from dugout.llm.documents import read_corpus
from dugout.llm.importance import filter_resampled
from dugout.llm.mixing import mix_sources
from dugout.llm.packing import pack_pieces
from dugout.llm.secret_scan import redact_secrets
from dugout.llm.simhash import drop_near_duplicates
from dugout.llm.tokens import tokenize_into_pieces
from dugout.session import build_session
from dugout.sources.storage import exists, join_path, stage, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality."""
    return filter_resampled(docs, read_corpus(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each document and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and pack the pieces into 1024-token sequences.

    To rebuild a sequence, concatenate its ``ids`` (little-endian int32) in ``offset`` order.
    """
    return pack_pieces(tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    If ``out_dir`` is set, each stage's output is saved there under the stage name. Nothing is
    overwritten: if any output path exists, ``FileExistsError`` is raised before any stage runs.
    """
    if out_dir and (
        existing := [n for n, _ in STAGES if exists(spark, join_path(out_dir, n))]
    ):
        raise FileExistsError(f"{out_dir} already holds {', '.join(existing)}")
    docs = read_corpus(spark, sf_dir)
    for name, transform in STAGES:
        result = transform(spark, docs, sf_dir)
        docs = (
            write_table(result, join_path(out_dir, name))
            if out_dir
            else stage(result, name)
        )
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="folder for the table of each stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir, args.out_dir)


if __name__ == "__main__":
    main()
