"""Select high-quality documents by importance resampling.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
hashed bag-of-n-grams models are fitted: a target model on documents labelled as good and a raw
model on the whole corpus. A document's weight is their likelihood ratio, normalized to a fixed
passage length. Taking the top ``k`` log weights after adding Gumbel noise gives a weighted sample
without replacement.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from dugout.llm.arrays import (
    RollingHash,
    counts_to_offsets,
    counts_to_run_ids,
    find_runs,
    splitmix64_mix,
    mark_run_starts,
    text_bytes,
)
from dugout.llm.documents import document_key, nest_rows_with_key, read_corpus
from dugout.llm.workers import map_partitions, map_texts, text_slices
from dugout.operators.joins import lookup_join
from dugout.operators.ranks import with_rank
from dugout.sources.storage import stage

_BLANK, _LETTER, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _LETTER
            if byte > 0x7F or chr(byte).isalnum()
            else _MARK if byte > 0x20 else _BLANK
        )
        for byte in range(256)
    ],
    np.uint8,
)
# Normalizing to a fixed passage length keeps long texts from amplifying a small model bias.
PASSAGE_TOKENS = 256
MIN_TOKENS = 32
# Normalized log weights are bounded, so this width gives at most a few thousand histogram bins.
_BAND_WIDTH = 4


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for importance resampling.

    ``k`` is the sample size. It defaults to the number of documents above the weight threshold that
    best separates the good and bad labels. The raw model is fitted on every row. The target model
    is fitted on two thirds of the good documents, selected by hash and capped at
    ``max_target_documents``, so that threshold selection also sees held-out documents.
    ``smoothing`` is the pseudocount that shrinks each bucket's ratio towards 1.
    """

    k: int | None = None
    n_buckets: int = 1 << 15
    max_target_documents: int = 100_000
    smoothing: float = 20.0
    seed: int = 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled as good, and flag whether it is sampled."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    resampled = resample(docs, labels)
    return resampled.select("document.doc_id", "log_weight", "draw", "rank", "keep")


def filter_resampled(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows selected by ``resample``, with all their columns."""
    rejected = resample(docs, labels, config).filter("NOT keep").select("document")
    selected = lookup_join(
        nest_rows_with_key(docs, document_key()), rejected, "document", "left_anti"
    )
    return selected.select("row.*")


def resample(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return each ``document`` with its ``log_weight``, its noisy ``draw``, ``rank`` and ``keep``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels are ignored,
    and an id with conflicting labels is bad. If either class is missing, no threshold can be
    fitted, so all documents are kept by default. Null or empty text has log weight 0. Rows are
    deduplicated by id and text, and ties go to the smaller id. The noise is derived from a hash of
    the document, so results are deterministic. Extra columns are ignored.
    """
    labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    labels = labels.groupBy("doc_id").agg(expr("min(quality) > 0 AS is_good"))
    log_ratios = fit_log_ratios(docs, labels.filter("is_good").select("doc_id"), config)
    uniform = (
        shiftrightunsigned(xxhash64("document", lit(config.seed)), 12) + 0.5
    ) / 2**52
    weighted_docs = stage(
        docs.select(document_key(), log_weight("text", log_ratios).alias("log_weight"))
        .distinct()
        .withColumn("draw", col("log_weight") - log(-log(uniform))),
        "importance",
    )
    k = (
        _count_above_best_threshold(weighted_docs, labels)
        if config.k is None
        else config.k
    )
    return with_rank(weighted_docs, [desc("draw"), "document"]).withColumn(
        "keep", col("rank") <= k
    )


def fit_log_ratios(
    docs: DataFrame, target_ids: DataFrame, config: ResamplingConfig
) -> np.ndarray:
    """Fit both models in one pass, and return each bucket's log ratio of target to raw probability.

    ``target_ids`` must contain distinct ``doc_id`` values.
    """
    n_buckets = config.n_buckets

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, n_buckets), np.int64)
        for batch in text_slices(batches):
            text_idx, buckets = hashed_ngrams(batch["text"], n_buckets)
            is_target = (
                batch["is_target"].is_valid().to_numpy(zero_copy_only=False)[text_idx]
            )
            raw += np.bincount(buckets.ravel(), minlength=n_buckets)
            target += np.bincount(
                buckets.compress(is_target, axis=1).ravel(), minlength=n_buckets
            )
        seen = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": seen, "raw": raw[seen], "target": target[seen]}
        )

    shuffled_ids = target_ids.orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id")
    # This limit bounds the size of the broadcast.
    sample_size = min(
        config.max_target_documents, math.ceil(target_ids.count() * 2 / 3)
    )
    sample = shuffled_ids.limit(sample_size).withColumn("is_target", lit(True))
    flagged_docs = docs.select("doc_id", "text").join(
        broadcast(sample), "doc_id", "left"
    )
    counts = map_partitions(
        flagged_docs, count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    totals = counts.groupBy("bucket").sum("raw", "target").toArrow()
    raw, target = np.zeros((2, n_buckets))
    seen, raw[seen], target[seen] = (column.to_numpy() for column in totals.columns)
    expected = raw * target.sum() / max(raw.sum(), 1)
    return np.log((target + config.smoothing) / (expected + config.smoothing))


def log_weight(text: Column | str, log_ratios: np.ndarray) -> Column:
    """Sum the log ratios of all n-grams in each text, normalized to ``PASSAGE_TOKENS`` tokens.

    Texts under ``MIN_TOKENS`` tokens carry little signal and count as padded with neutral tokens.
    """

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        text_idx, buckets = hashed_ngrams(texts, len(log_ratios))
        sums = np.bincount(text_idx, log_ratios[buckets].sum(axis=0), len(texts))
        n_tokens = np.bincount(text_idx, minlength=len(texts))
        return pa.array(sums * PASSAGE_TOKENS / np.maximum(n_tokens, MIN_TOKENS))

    return map_texts(compute_log_weights, text, "double")


def hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's text index, and a two-row array of its unigram and bigram buckets.

    A token is a run of letters and digits, or a run of punctuation. A token equal to either of the
    previous two is replaced by a repeat sentinel, so keyword stuffing is detected for any word.
    """
    data, offsets = text_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_start = mark_run_starts(byte_classes)
    is_start[offsets[offsets < len(data)]] = True
    starts, sizes = find_runs(is_start)
    is_token = byte_classes[starts] != _BLANK
    starts, sizes = starts[is_token], sizes[is_token]
    text_idx = counts_to_run_ids(np.diff(starts.searchsorted(offsets)))
    raw_tokens = RollingHash(data).slices(starts, starts + sizes)
    tokens = raw_tokens.copy()
    for lag in (2, 1):
        tokens[lag:][
            (raw_tokens[lag:] == raw_tokens[:-lag])
            & (text_idx[lag:] == text_idx[:-lag])
        ] = lag
    prev_tokens = np.where(mark_run_starts(text_idx), 0, np.roll(tokens, 1))
    hashes = np.stack([tokens, splitmix64_mix(3 * prev_tokens + tokens)])
    return text_idx, ((hashes & 0xFFFFFFFF) * n_buckets >> 32).view(np.int64)


def _count_above_best_threshold(weighted_docs: DataFrame, labels: DataFrame) -> int:
    """Count the documents above the weight threshold that misclassifies the fewest labelled ones.

    If several thresholds tie, use the one closest to the midpoint of their range.
    """
    weight_bin = floor(col("log_weight") / _BAND_WIDTH).alias("band")
    histogram = (
        lookup_join(
            weighted_docs.select("document.doc_id", weight_bin), labels, "doc_id"
        )
        .groupBy("band")
        .agg(count("*"), count_if("is_good"), count_if(~col("is_good")))
    )
    bins, n_total, n_good, n_bad = (
        np.array(sorted(histogram.collect())).reshape(-1, 4).T
    )
    if not (n_good.any() and n_bad.any()):
        return int(n_total.sum())
    edges = np.pad(bins, 1, "edge")
    errors = counts_to_offsets(n_good) - counts_to_offsets(n_bad)
    best = np.flatnonzero(errors == errors.min())
    midpoint = bins.searchsorted((edges[best[0]] + edges[best[-1] + 1]) / 2)
    return int(n_total[best[abs(best - midpoint).argmin()] :].sum())
