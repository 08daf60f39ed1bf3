"""Find and remove near duplicates by SimHash (Charikar, 2002) of word shingles."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh64_intdigest

from dugout.llm.arrays import counts_to_run_ids, concat_ranges, text_bytes
from dugout.llm.documents import document_key, nest_rows_with_key, read_corpus
from dugout.llm.pigeonring import find_near_duplicate_edges
from dugout.llm.workers import map_texts
from dugout.operators.graphs import connected_components
from dugout.operators.joins import lookup_join
from dugout.sources.storage import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SPACE_BYTE = ord(" ")
# Lowercases A-Z and maps all ASCII whitespace to spaces.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash and near-duplicate cluster id of every document in the corpus."""
    return near_duplicate_groups(read_corpus(spark, data_dir))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents transitively, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` as 16 hex digits and ``component_id``, the smallest id in
    the cluster. The search has no false negatives. Texts with no words, including nulls, have
    fingerprint 0 and are clustered like any other. Every input row produces one output row, even
    duplicates. Rows with null ids are included, but ``component_id`` is null only if every id in
    the cluster is null. Extra columns are ignored.
    """
    members, representatives = _cluster_documents(docs, shingle_words, max_distance)
    return lookup_join(members, representatives, "component").selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest id and preserving all columns."""
    _, representatives = _cluster_documents(docs, shingle_words, max_distance)
    distinct_docs = nest_rows_with_key(docs, document_key()).dropDuplicates(
        ["document"]
    )
    deduplicated = distinct_docs.join(
        representatives.selectExpr("leader AS document"), "document", "left_semi"
    )
    return deduplicated.select("row.*")


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each ``document`` with its SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingle hashes. A-Z are lowercased, and
    every occurrence of a shingle is hashed using XXH64 with seed 42. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    fingerprint = map_texts(
        partial(_simhash_batch, shingle_words=shingle_words), "text", "bigint"
    )
    return docs.select(document_key(), fingerprint.alias("fingerprint"))


def _simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, counts = _shingle_hashes(texts, shingle_words)
    bin_offsets = 256 * counts_to_run_ids(counts)
    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        majority_bits.append(2 * (histogram @ _BITS_OF_BYTE) > counts[:, None])
    return pa.array(
        np.packbits(np.hstack(majority_bits), bitorder="little").view("<i8")
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the shingle count for each text."""
    data, offsets = text_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    normalized = np.insert(normalized, offsets[1:], _SPACE_BYTE)
    in_word = normalized != _SPACE_BYTE
    ends_word = np.roll(in_word, 1) & ~in_word
    word_offsets = np.flatnonzero(ends_word).searchsorted(
        offsets + np.arange(len(offsets))
    )
    # Keep exactly one space after each word so that every shingle is a slice of the buffer.
    collapsed = normalized[in_word | ends_word]
    word_starts = np.append(0, np.flatnonzero(collapsed == _SPACE_BYTE) + 1)

    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words, n_words - widths + 1, 0)
    first_words = concat_ranges(word_offsets[:-1], counts)
    buffer = collapsed.tobytes()
    starts = word_starts[first_words]
    stops = word_starts[first_words + widths.repeat(counts)] - 1
    hashes = (
        xxh64_intdigest(buffer[a:b], HASH_SEED) for a, b in zip(starts.data, stops.data)
    )
    return np.fromiter(hashes, "<u8", len(first_words)), counts


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return documents with their ``component`` and each component's representative, ``leader``."""
    hashed_docs = stage(compute_simhashes(docs, shingle_words), "simhash")
    # Exact duplicates share a fingerprint, so any number of them adds only one row to the search.
    first_doc = expr(
        "min(struct(document.doc_id IS NULL AS lacks_id, document)) AS first"
    )
    fingerprints = stage(hashed_docs.groupBy("fingerprint").agg(first_doc), "simhash")
    components = connected_components(
        find_near_duplicate_edges(fingerprints.select("fingerprint"), max_distance)
    )

    def with_component(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, components, {"fingerprint": "node"})
        return joined.withColumn("component", coalesce("component", "fingerprint"))

    representative = expr("min(first).document AS leader")
    return with_component(hashed_docs), with_component(fingerprints).groupBy(
        "component"
    ).agg(representative)
