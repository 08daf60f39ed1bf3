"""Write a corpus as matrices of token ids using best-fit-decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, and a segment tree finds the smallest gap that fits each piece.
The ids are shuffled once into shards of bounded size. Each shard is written as one Parquet file
with one row per matrix row.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from dugout.llm.arrays import (
    binary_array,
    list_array,
    counts_to_offsets,
    concat_ranges,
    text_bytes,
)
from dugout.llm.documents import read_corpus, total_bytes
from dugout.llm.packing import LONGEST_FIRST, shard_round_robin, read_shard
from dugout.llm.tokens import TokenizationConfig, tokenize_into_pieces
from dugout.llm.workers import map_partitions
from dugout.sources.storage import output_folder

SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens int, dtype string, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<bigint>, starts array<bigint>"
)

_TOKENS_PER_BATCH = 1 << 20


def packed_token_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed sequences of 1024 token ids, and return those sequences."""
    docs = read_corpus(spark, data_dir)
    return write_token_matrices(docs, output_folder(spark, out_dir, "token_matrices"))


def write_token_matrices(
    docs: DataFrame,
    path: str,
    tokenization: TokenizationConfig = TokenizationConfig(),
    pad_id: int = 0,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Pack documents into sequences, write them to the new directory ``path`` and read them back.

    ``input_ids`` and ``position_ids`` are arrays of the NumPy type in ``dtype``, padded to the
    sequence length with ``pad_id`` and 0 respectively. Positions reset at each segment.
    ``cu_seqlens`` holds 0 followed by each segment's end offset. ``doc_ids`` and ``starts`` record
    each segment's source document and offset within it, so every token is accounted for. Each
    shard covers about ``shard_bytes`` of text.

    A null or empty text produces only the EOS token. Rows with null or duplicate ids are packed
    individually, extra columns are ignored, and empty input produces an empty table.
    """
    seq_len = tokenization.sequence_length
    dtype = (
        tokenization.narrowest_type() if max(pad_id, seq_len - 1) < 1 << 16 else "<u4"
    )
    pad_row = np.full(seq_len, pad_id, dtype)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_id, shard in read_shard(batches):
            order = pc.sort_indices(shard, LONGEST_FIRST).to_numpy()
            bins = pack_best_fit(shard["length"].to_numpy()[order], seq_len)
            order = order[bins.argsort(kind="stable")]
            bin_offsets = counts_to_offsets(np.bincount(bins))
            shard = shard.combine_chunks()
            batch_size = max(1, _TOKENS_PER_BATCH // seq_len)
            for start in range(0, len(bin_offsets) - 1, batch_size):
                offsets = bin_offsets[start : start + batch_size + 1]
                segments = shard.take(order[offsets[0] : offsets[-1]]).to_batches()[0]
                yield _build_sequence_batch(
                    segments, offsets - offsets[0], first_id + start, pad_row
                )

    pieces = tokenize_into_pieces(docs, tokenization, dtype)
    shards = shard_round_robin(pieces, total_bytes(docs) / shard_bytes)
    writer = map_partitions(shards, pack_partition, SEQUENCES_SCHEMA).write
    writer.option("parquet.enable.dictionary", False).parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(SEQUENCES_SCHEMA).parquet(path)


def as_matrix(sequences: pa.Table, column: str = "input_ids") -> np.ndarray:
    """View the token or position ids of packed sequences (e.g. from one file) as a matrix."""
    if not len(sequences):
        return np.zeros((0, 0), np.uint16)
    data, _ = text_bytes(sequences[column].combine_chunks())
    return data.view(sequences["dtype"][0].as_py()).reshape(len(sequences), -1)


def pack_best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index: the fullest open bin that fits it, or else a new bin."""
    gap_tree = _GapSegmentTree(capacity)
    gap_tree.mark(capacity, True)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    assignments, n_bins = [], 0
    for length in lengths.tolist():
        gap = gap_tree.tightest(length)
        if gap == capacity:
            assignments.append(n_bins)
            n_bins += 1
        else:
            assignments.append(bins_by_gap[gap].pop())
            gap_tree.mark(gap, bool(bins_by_gap[gap]))
        bins_by_gap[gap - length].append(assignments[-1])
        gap_tree.mark(gap - length, True)
    return np.array(assignments, np.int64)


class _GapSegmentTree:
    """A segment tree over gap sizes; each node stores the largest available gap in its subtree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._widest = [0] * (2 * self._first_leaf)

    def mark(self, gap: int, is_available: bool) -> None:
        node = self._first_leaf + gap
        max_gap = gap if is_available else 0
        while node and self._widest[node] != max_gap:
            self._widest[node] = max_gap
            node, max_gap = node // 2, max(max_gap, self._widest[node ^ 1])

    def tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._widest[2 * node] < length)
        return node - self._first_leaf


def _build_sequence_batch(
    segments: pa.RecordBatch, offsets: np.ndarray, first_id: int, pad_row: np.ndarray
) -> pa.RecordBatch:
    """Build one padded sequence from the segments between each pair of consecutive ``offsets``."""
    lengths = segments["length"].to_numpy()
    row_indices = np.arange(len(offsets))
    token_offsets = counts_to_offsets(lengths)
    n_tokens = np.diff(token_offsets[offsets])
    token_mask = np.arange(len(pad_row)) < n_tokens[:, None]
    ids = np.tile(pad_row, (len(n_tokens), 1))
    ids[token_mask] = text_bytes(segments["ids"])[0].view(ids.dtype)
    positions = np.zeros_like(ids)
    positions[token_mask] = concat_ranges(0, lengths)
    ends = token_offsets[1:] - token_offsets[offsets[:-1]].repeat(np.diff(offsets))
    columns = {
        "sequence_id": first_id + row_indices[:-1],
        "n_tokens": n_tokens.astype(np.int32),
        "dtype": [ids.dtype.str] * len(n_tokens),
        "input_ids": binary_array(ids.ravel(), row_indices * len(pad_row)),
        "position_ids": binary_array(positions.ravel(), row_indices * len(pad_row)),
        "cu_seqlens": list_array(
            np.insert(ends, offsets[:-1], 0).astype(np.int32), offsets + row_indices
        ),
        "doc_ids": list_array(segments["doc_id"], offsets),
        "starts": list_array(segments["start"], offsets),
    }
    return pa.record_batch(columns)
