"""Pack document pieces into sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
Each placement depends on all previous ones, so pieces are distributed evenly across bounded-size
shards. Each shard is a sample of the length distribution and is packed by a single task. That task
reads only lengths and keys, regardless of row width; its placements are joined back to the pieces.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, monotonically_increasing_id, spark_partition_id

from dugout.llm.documents import read_corpus
from dugout.llm.tokens import TokenizationConfig, tokenize_into_pieces
from dugout.llm.workers import map_partitions
from dugout.sources.storage import stage

LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]

_ROW = "_row"
_PLACEMENT_COLUMNS = ("sequence_id", "offset")

# A bin is underfilled if more than this fraction of its capacity is unused.
_UNDERFILL_THRESHOLD = 1 / 32


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 1024-token sequences."""
    return build_packing_plan(read_corpus(spark, data_dir))


def build_packing_plan(
    docs: DataFrame, config: TokenizationConfig = TokenizationConfig()
) -> DataFrame:
    """Tokenize and pack documents, replacing the token ids with their checksum ``ids_crc32``."""
    pieces = (
        tokenize_into_pieces(docs, config)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, config.sequence_length)


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, shard_pieces: int = 65_536
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row from ``tokenize_into_pieces``.

    Sequences are filled contiguously from offset 0 and hold at most ``capacity`` tokens. All other
    columns are preserved, including token ids if present; existing placements are overwritten.
    Duplicate rows are placed separately, and empty input produces empty output. Pieces whose
    length is null, below 1 or above the capacity get null placements.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for base_sequence_id, shard in read_shard(batches):
            shard = shard.sort_by(sort_keys)
            lengths = shard["length"].fill_null(0).to_numpy()
            is_invalid = (lengths < 1) | (lengths > capacity)
            bins, offsets = np.zeros((2, len(shard)), np.int64)
            bins[~is_invalid], offsets[~is_invalid] = _pack_with_refinement(
                lengths[~is_invalid], capacity
            )
            placement_arrays = pa.array(
                base_sequence_id + bins, mask=is_invalid
            ), pa.array(offsets, mask=is_invalid)
            yield from pa.table(
                [shard[_ROW], *placement_arrays], [_ROW, *_PLACEMENT_COLUMNS]
            ).to_batches()

    sort_keys = [*LONGEST_FIRST, (_ROW, "ascending")]
    # Staging materializes the row ids so they stay stable; they distinguish duplicate pieces.
    pieces = stage(
        pieces.drop(*_PLACEMENT_COLUMNS).withColumn(
            _ROW, monotonically_increasing_id()
        ),
        "pieces",
    )
    shards = shard_round_robin(
        pieces.select(*dict(sort_keys)), pieces.count() / shard_pieces
    )
    placements = map_partitions(
        shards, pack_partition, f"{_ROW} bigint, sequence_id bigint, offset bigint"
    )
    return pieces.join(placements, _ROW, "left").drop(_ROW)


def _pack_with_refinement(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the items, then repack underfilled bins until the bin count stops decreasing.

    The algorithm keeps gaps of all sizes open for future items, so some are unused when a shard ends.
    """
    bins, offsets = pack_sum_of_squares(lengths, capacity)
    while True:
        is_underfilled = np.bincount(bins, lengths) < capacity * (
            1 - _UNDERFILL_THRESHOLD
        )
        repack_mask = is_underfilled[bins]
        new_bins, new_offsets = pack_sum_of_squares(lengths[repack_mask], capacity)
        if new_bins.max(initial=-1) + 1 >= is_underfilled.sum():
            return bins, offsets
        bins[repack_mask], offsets[repack_mask] = (
            np.flatnonzero(is_underfilled)[new_bins],
            new_offsets,
        )
        bins = np.unique(bins, return_inverse=True)[1]


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin and offset.

    If ``n[g]`` is the number of open bins with free space ``g``, each item is placed to minimize
    the sum of ``n[g] ** 2``. Ties prefer the tightest fit, with a new bin as the last choice.
    """
    # Change in the sum of squares when a bin is removed from or added to a gap's count. New bins
    # (removed from gap ``capacity``) and full bins (added to gap 0) are not counted.
    removal_cost = np.append(np.full(capacity, np.inf), 0)
    insertion_cost = np.append(0, np.ones(capacity))
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    bins, offsets, n_bins = [], [], 0
    for length in lengths.tolist():
        new_gap = int(
            (removal_cost[length:] + insertion_cost[: capacity + 1 - length]).argmin()
        )
        old_gap = new_gap + length
        bins.append(bins_by_gap[old_gap].pop() if old_gap < capacity else n_bins)
        offsets.append(capacity - old_gap)
        n_bins += old_gap == capacity
        bins_by_gap[new_gap].append(bins[-1])
        for gap in (old_gap, new_gap):
            if 0 < gap < capacity:
                count = len(bins_by_gap[gap])
                removal_cost[gap] = 1 - 2 * count if count else np.inf
                insertion_cost[gap] = 1 + 2 * count
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def shard_round_robin(pieces: DataFrame, n_shards: float) -> DataFrame:
    """Repartition round-robin so duplicates cannot cause skew, and prepend the partition id."""
    return pieces.repartition(math.ceil(n_shards) or 1).select(
        spark_partition_id(), "*"
    )


def read_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Yield a shard's base sequence id and its rows, or nothing if the shard is empty."""
    if batches := list(batches):
        shard = pa.Table.from_batches(batches)
        yield shard[0][0].as_py() << 32, shard.remove_column(0)
