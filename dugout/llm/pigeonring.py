"""Connect all 64-bit fingerprints within a given Hamming distance using pigeonring filtering.

See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018).
Split the bits into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d``
bits, there is a start segment from which every chain of ``n`` consecutive segments differs in at
most ``n * d / m`` bits. Short chains therefore contain exactly matching segments, which serve as a
blocking key. Longer chains prune candidates within a group, so few pairs need a full distance check.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from dugout.llm.arrays import find_runs, mark_run_starts
from dugout.llm.workers import bucket_count, hash_bucket, map_buckets
from dugout.operators.joins import lookup_join
from dugout.sources.storage import stage

FINGERPRINT_BITS = 64

_ROWS_PER_BUCKET = 250_000


@dataclass(frozen=True)
class PigeonringFilter:
    """Ring of ``2 * (max_distance + 1)`` segments, so a viable chain starts with two exact matches."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )

    @property
    def n_segments(self) -> int:
        return 2 * (self.max_distance + 1)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments beginning at segment ``start``."""
        n_segments = self.n_segments
        bits = (
            bit
            for bit in range(FINGERPRINT_BITS)
            if (bit * n_segments // FINGERPRINT_BITS - start) % n_segments < length
        )
        return sum(1 << bit for bit in bits)

    def keys(self) -> list[tuple[int, int]]:
        """Return (start, mask) blocking keys; near-duplicates match on a mask for their chain's start.

        Each mask covers the longest chain allowing one differing bit, minus a segment that may hold it.
        """
        lengths = [n for n in range(1, self.n_segments + 1) if self.budget(n) <= 1]
        mismatch_offsets = [n - 1 for n in lengths if self.budget(n)]
        if not mismatch_offsets:
            return [(0, self.chain(0, self.n_segments))]
        return [
            (start, self.chain(start, lengths[-1]) & ~self.chain(start + offset, 1))
            for start in range(self.n_segments)
            for offset in mismatch_offsets
        ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_group_size: int = 2048
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all near-duplicate pairs.

    ``fingerprints`` is a staged table of distinct ``fingerprint`` values. Each group emits a
    spanning forest instead of all its pairs. Groups larger than ``max_group_size`` are first split
    repeatedly on their varying bits; every near-duplicate pair still shares at least one subgroup.
    """
    ring = PigeonringFilter(max_distance)
    key_literals = [
        f"({start}, {mask - (mask >> 63 << FINGERPRINT_BITS)}L)"
        for start, mask in ring.keys()
    ]
    members = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(key_literals)})) AS (start, mask)"
    ).selectExpr(
        "fingerprint", "start", "xxhash64(start, mask, fingerprint & mask) AS key"
    )
    n_rows = fingerprints.count() * len(key_literals)
    n_buckets = bucket_count(members.sparkSession, n_rows, _ROWS_PER_BUCKET)
    members = _split_oversized_groups(
        members, max_distance + 1, max(max_group_size, 1 << max_distance)
    )
    bucketed = members.withColumn("bucket", hash_bucket(n_buckets, "key"))
    return map_buckets(
        bucketed, partial(_build_group_edges, ring=ring), "a bigint, b bigint"
    )


def _split_oversized_groups(
    members: DataFrame, n_masks: int, max_group_size: int
) -> DataFrame:
    """Split oversized groups on ``n_masks`` masks of their varying bits; near-duplicates match on one."""
    varying_expr = "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"
    bits_expr = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(varying, bit) = 1)"
    )
    masks_expr = (
        f"transform(sequence(0, {n_masks - 1}), part -> aggregate("
        f"filter({bits_expr}, (bit, place) -> place % {n_masks} = part),"
        " 0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS masks"
    )
    finalized = []
    while True:
        group_stats = members.groupBy("key").agg(
            count("*").alias("size"), expr(varying_expr)
        )
        oversized = group_stats.filter(
            f"size > {max_group_size} AND bit_count(varying) >= {n_masks}"
        )
        oversized = stage(oversized.selectExpr("key", masks_expr), "crowded")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)
        finalized.append(lookup_join(members, oversized, "key", "left_anti"))
        members = stage(
            lookup_join(members, oversized, "key", "inner")
            .selectExpr("fingerprint", "start", "key", "explode(masks) AS mask")
            .selectExpr(
                "fingerprint", "start", "xxhash64(key, mask, fingerprint & mask) AS key"
            ),
            "crowded",
        )


def _build_group_edges(members: pa.Table, ring: PigeonringFilter) -> pa.Table:
    members = members.sort_by([("key", "ascending"), ("start", "ascending")])
    key, start, fingerprint = (
        members[name].to_numpy() for name in ("key", "start", "fingerprint")
    )
    group_starts, group_sizes = find_runs(mark_run_starts(key, start))
    group_ends = (group_starts + group_sizes).repeat(group_sizes)
    unique_fingerprints, node_ids = np.unique(fingerprint, return_inverse=True)
    parent = np.arange(len(unique_fingerprints))
    chain_masks = {
        length: np.array(
            [ring.chain(segment, length) for segment in range(ring.n_segments)],
            np.uint64,
        )
        for length in range(1, ring.n_segments)
        if ring.budget(length)
    }
    # Compare each member with the one ``step`` rows ahead, so no pass has more pairs than members.
    active = np.arange(len(key))
    for step in range(1, group_sizes.max()):
        left = active = active[active + step < group_ends[active]]
        diff_bits = (fingerprint[left] ^ fingerprint[left + step]).view(np.uint64)
        for length, masks in chain_masks.items():
            is_viable = np.bitwise_count(diff_bits & masks[start[left]]) <= ring.budget(
                length
            )
            left = left[is_viable]
            diff_bits = diff_bits[is_viable]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        _union_sets(parent, node_ids[left], node_ids[left + step])
    non_roots = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.table(
        {
            "a": unique_fingerprints[non_roots],
            "b": unique_fingerprints[_find_roots(parent, non_roots)],
        }
    )


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while left.size:
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        left, right = left[left != right], right[left != right]


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parent[parent[nodes]]) != parent[nodes]).any():
        parent[nodes] = grandparents
    return grandparents
