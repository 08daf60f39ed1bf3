"""Remove long substrings from each document that also occur in an earlier document.

Implements the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes
Language Models Better" (2022), without a corpus-wide suffix array. Candidate spans are partitioned
by topic (see ``anchors``), so identical windows end up adjacent in the same small suffix array. A
topic too large for one array is split across several, and the earliest occurrences from each are
then compared in a second pass.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr

from dugout.llm.anchors import find_shared_spans
from dugout.llm.arrays import (
    binary_array,
    copy_byte_slices,
    list_array,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    find_runs,
    mark_run_starts,
    text_bytes,
)
from dugout.llm.documents import read_corpus, text_or_empty
from dugout.llm.suffix_arrays import build_suffix_arrays
from dugout.llm.workers import (
    bucket_count,
    hash_bucket,
    map_buckets,
    map_partitions,
    text_slices,
)
from dugout.operators.joins import lookup_join
from dugout.sources.storage import stage

_TEXT_KEY = ["doc_id", "text_hash"]
_EXCERPTS_SCHEMA = (
    "doc_id bigint, text_hash int, start int, topic bigint, salt bigint, bytes binary"
)
_MATCHES_SCHEMA = "doc_id bigint, text_hash int, start int, stop int, undecided binary"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start:int,stop:int>>, kept binary"

_BUCKET_BYTES = 1 << 20
_LANE_BYTES = 4096
_COMPARE_BATCH_SIZE = 1 << 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a hash of the remaining bytes."""
    return remove_repeated_strings(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 50, topic_bytes: int = 1 << 17
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    For each row, returns ``doc_id``, ``n_bytes``, the merged ``removed`` spans as ``start`` and
    ``stop`` byte offsets, and the ``kept`` bytes, which may be cut mid-character. Matches are
    computed on the original input and never cross documents. Null text is treated as empty. Rows
    with the same id are not deduplicated against each other, and rows with a null id are excluded
    from matching. Extra columns are ignored. Topics over ``topic_bytes`` are salted across tasks.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    texts = texts.withColumn("text_hash", F.hash("text"))
    candidate_spans = _stage_with_shuffle_cleanup(
        find_shared_spans(texts.filter("doc_id IS NOT NULL"), min_bytes)
    )
    excerpts = _extract_excerpts(texts, candidate_spans, min_bytes, topic_bytes)
    matches = _stage_with_shuffle_cleanup(
        map_buckets(
            excerpts, partial(_find_repeated_spans, width=min_bytes), _MATCHES_SCHEMA
        )
    )
    duplicates = matches.filter("undecided IS NULL").drop("undecided")
    duplicates = duplicates.unionByName(
        _resolve_undecided_windows(matches.filter("undecided IS NOT NULL"), min_bytes)
    )
    spans = duplicates.groupBy(*_TEXT_KEY).agg(
        expr("collect_set(struct(start, stop)) AS spans")
    )
    return map_partitions(
        lookup_join(texts, _stage_with_shuffle_cleanup(spans), _TEXT_KEY),
        _remove_spans,
        _CLEANED_SCHEMA,
    )


def _stage_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Stage a small result and have Spark delete its large upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return stage(df, "repeats")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _extract_excerpts(
    texts: DataFrame, candidate_spans: DataFrame, width: int, topic_bytes: int
) -> DataFrame:
    """Extract each candidate span's bytes and assign a bucket. Only large topics get a ``salt``."""

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch["text"])
            spans, row_idx = _explode_structs(batch["stretches"])
            sizes = spans["count"].to_numpy() + width - 1
            excerpts = copy_byte_slices(
                data, offsets[row_idx] + spans["start"].to_numpy(), sizes
            )
            columns = {name: batch[name].take(row_idx) for name in _TEXT_KEY}
            columns |= {name: spans[name] for name in ("start", "topic", "salt")}
            yield pa.record_batch(columns | {"bytes": excerpts})

    n_bytes = F.sum(col("count") + (width - 1))
    n_buckets = bucket_count(
        texts.sparkSession, candidate_spans.agg(n_bytes).first()[0], _BUCKET_BYTES
    )
    salt_counts = candidate_spans.groupBy("topic").agg(
        ceil(n_bytes / topic_bytes).alias("n_salts")
    )
    spans_by_text = (
        lookup_join(candidate_spans, salt_counts.filter("n_salts > 1"), "topic")
        .withColumn("salt", hash_bucket(col("n_salts"), *_TEXT_KEY, "start"))
        .groupBy(*_TEXT_KEY)
        .agg(expr("collect_set(struct(start, count, topic, salt)) AS stretches"))
    )
    excerpts = map_partitions(
        lookup_join(texts, spans_by_text, _TEXT_KEY, "inner"),
        extract_partition,
        _EXCERPTS_SCHEMA,
    )
    return excerpts.withColumn("bucket", hash_bucket(n_buckets, "topic", "salt"))


def _find_repeated_spans(excerpts: pa.Table, width: int) -> pa.Table:
    """Return duplicate spans, plus undecided spans (with bytes) that may match in another suffix array."""
    excerpts = excerpts.sort_by(
        [(name, "ascending") for name in ("topic", "bytes", "doc_id")]
    )
    topic = excerpts["topic"].to_numpy()
    doc_id = excerpts["doc_id"].to_numpy()
    contents = excerpts["bytes"].combine_chunks()
    # Deduplicate excerpts within a topic so each is indexed once, under its smallest doc_id.
    run_starts, n_copies = find_runs(
        mark_run_starts(topic, contents.dictionary_encode().indices.to_numpy())
    )
    data, offsets = text_bytes(contents.take(run_starts))
    lane_sizes, is_split = _assign_lanes(topic[run_starts], offsets)
    min_doc_ids = _min_doc_id_per_window(
        data, offsets, doc_id[run_starts], lane_sizes, width
    )

    unique_idx = counts_to_run_ids(n_copies)
    is_partial = is_split[unique_idx] | excerpts["salt"].is_valid().to_numpy()
    n_windows = np.diff(offsets)[unique_idx] - width + 1
    window_starts, excerpt_idx = concat_ranges(
        offsets[unique_idx], n_windows
    ), counts_to_run_ids(n_windows)
    is_duplicate = min_doc_ids[window_starts] < doc_id[excerpt_idx]
    span_starts, counts = find_runs(mark_run_starts(excerpt_idx, is_duplicate))
    should_emit = is_duplicate[span_starts] | is_partial[excerpt_idx[span_starts]]
    span_starts = span_starts[should_emit]
    sizes = counts[should_emit] + width - 1
    excerpt_idx, window_starts, is_duplicate = (
        excerpt_idx[span_starts],
        window_starts[span_starts],
        is_duplicate[span_starts],
    )

    start = (
        excerpts["start"].to_numpy()[excerpt_idx]
        + window_starts
        - offsets[unique_idx[excerpt_idx]]
    )
    undecided = copy_byte_slices(
        data, window_starts[~is_duplicate], sizes[~is_duplicate]
    )
    columns = {name: excerpts[name].take(excerpt_idx) for name in _TEXT_KEY} | {
        "start": start.astype(np.int32),
        "stop": (start + sizes).astype(np.int32),
        "undecided": undecided.take(
            pa.array((~is_duplicate).cumsum() - 1, mask=is_duplicate)
        ),
    }
    return pa.table(columns)


def _assign_lanes(
    topic: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack topics into lanes, whole if they fit; return lane sizes and a mask of split topics' excerpts."""
    starts = offsets[:-1]
    topic_starts, sizes = find_runs(mark_run_starts(topic))
    chunk_idx = (starts - starts[topic_starts].repeat(sizes)) // _LANE_BYTES
    chunk_starts = starts[mark_run_starts(topic, chunk_idx)]
    lane_starts = chunk_starts[mark_run_starts(chunk_starts // (_LANE_BYTES // 2))]
    return np.diff(lane_starts, append=offsets[-1]), (
        chunk_idx[topic_starts + sizes - 1] > 0
    ).repeat(sizes)


def _min_doc_id_per_window(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_id: np.ndarray,
    lane_sizes: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the smallest doc_id containing each window within its lane, indexed by window start."""
    sizes = np.diff(offsets)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], sizes - width + 1)] = True
    suffix_array = build_suffix_arrays(data, lane_sizes)
    suffix_array = suffix_array[is_window_start[suffix_array]]
    windows = sliding_window_view(data, width).view(f"S{width}")[:, 0]
    is_run_start = np.ones(len(suffix_array), bool)
    for batch_start in range(0, len(suffix_array), _COMPARE_BATCH_SIZE):
        batch = windows[
            suffix_array[batch_start : batch_start + _COMPARE_BATCH_SIZE + 1]
        ]
        is_run_start[batch_start + 1 : batch_start + len(batch)] = (
            batch[1:] != batch[:-1]
        )
    run_starts, counts = find_runs(is_run_start)
    min_doc_ids = doc_id.repeat(sizes)
    min_doc_ids[suffix_array] = np.minimum.reduceat(
        min_doc_ids[suffix_array], run_starts
    ).repeat(counts)
    return min_doc_ids


def _resolve_undecided_windows(undecided: DataFrame, width: int) -> DataFrame:
    """Find duplicates among the earliest window occurrences from each suffix array of a split topic."""
    windows = undecided.selectExpr(
        "*", f"explode(sequence(0, stop - start - {width})) AS at"
    ).selectExpr(
        *_TEXT_KEY,
        "start + at AS start",
        f"substring(undecided, at + 1, {width}) AS window",
    )
    doc_id_ranges = windows.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    return (
        lookup_join(
            windows, doc_id_ranges.filter("earliest < latest"), "window", "inner"
        )
        .filter("doc_id > earliest")
        .selectExpr(*_TEXT_KEY, "start", f"start + {width} AS stop")
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch["text"])
        spans, row_idx = _explode_structs(batch["spans"])
        starts, stops = (
            offsets[row_idx] + spans[name].to_numpy() for name in ("start", "stop")
        )
        order = starts.argsort()
        starts, stops = starts[order], np.maximum.accumulate(stops[order])
        is_run_start = mark_run_starts(row_idx)
        is_run_start[1:] |= starts[1:] > stops[:-1]
        run_starts, n_merged = find_runs(is_run_start)
        row_idx, starts, stops = (
            row_idx[run_starts],
            starts[run_starts],
            stops[run_starts + n_merged - 1],
        )

        lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = (np.arange(len(lengths)) % 2 == 0).repeat(lengths)
        list_offsets = starts.searchsorted(offsets)
        relative_bounds = [
            (bound - offsets[row_idx]).astype(np.int32) for bound in (starts, stops)
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": list_array(
                pa.StructArray.from_arrays(relative_bounds, ["start", "stop"]),
                list_offsets,
            ),
            "kept": binary_array(
                data[keep_mask],
                offsets - counts_to_offsets(stops - starts)[list_offsets],
            ),
        }
        yield pa.record_batch(columns)


def _explode_structs(list_column: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
    """Flatten a list-of-structs column into rows, and return them with their parent row indices."""
    counts = list_column.value_lengths().fill_null(0).to_numpy()
    return pa.RecordBatch.from_struct_array(list_column.flatten()), counts_to_run_ids(
        counts
    )
