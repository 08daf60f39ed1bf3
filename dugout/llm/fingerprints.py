"""Fuzzy hashing: fingerprints that stay similar when part of a text changes.

Implements context-triggered piecewise hashing from Kornblum, "Identifying Almost Identical Files"
(2006). A chunk ends wherever the rolling hash of the last few bytes (the context) is below a
threshold, so an edit only affects nearby boundaries. Each chunk contributes one signature symbol.
The format is ``BLOCK:FINE:COARSE``: the mean chunk size, and the signatures at that size and at
twice that size.

A repeated word or line has so few distinct contexts that it would trigger a boundary always or
never. Contexts that recur within a block are therefore ignored, and an oversized chunk is split at
its minimum context hash, about once per block. Repeated content then makes up the same proportion
of the signature as of the text.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import greatest, length, levenshtein, lit, split_part, when

from dugout.llm.arrays import (
    RollingHash,
    binary_array,
    concat_ranges,
    find_runs,
    splitmix64_mix,
    mark_run_starts,
    text_bytes,
)
from dugout.llm.workers import map_texts

CONTEXT_BYTES = 12
MIN_BLOCK_SIZE = 3
MIN_CHUNKS = 32
TARGET_CHUNKS = 64
MAX_CHUNKS = 128
MAX_BLOCKS_PER_CHUNK = 4
SYMBOLS_PER_REPEAT = 16

_SIGNATURE_ALPHABET = np.frombuffer(
    f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8
)
_MAX_HASH = np.uint64(2**64 - 1)


def piecewise_hash(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of each full text. Nulls are treated as empty.

    The block size doubles until about ``TARGET_CHUNKS`` chunks cover the text. It is then halved
    while there are fewer than ``MIN_CHUNKS``, and doubled while there are more than ``MAX_CHUNKS``.
    Signatures are never truncated.
    """
    return map_texts(_compute_fingerprints, text, "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two fingerprints: 1 if equal, near 0 for unrelated texts, null if either is null.

    The score is 1 minus the normalized edit distance of the best-matching pair of signatures with
    the same block size. It is 0 if the text lengths differ too much to share a block size.
    """
    (block, fine, coarse), (other_block, other_fine, other_coarse) = _parts(
        left
    ), _parts(right)
    best_similarity = greatest(
        _edit_similarity(fine, other_fine), _edit_similarity(coarse, other_coarse)
    )
    return (
        when(block == other_block, best_similarity)
        .when(block == 2 * other_block, _edit_similarity(fine, other_coarse))
        .when(2 * block == other_block, _edit_similarity(coarse, other_fine))
        .when(block != other_block, 0.0)
    )


def _parts(fingerprint: Column | str) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        split_part(fingerprint, lit(":"), lit(i)) for i in (1, 2, 3)
    )
    return block_size.cast("bigint"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    block_sizes = np.full(len(texts), MIN_BLOCK_SIZE)
    while (too_small := block_sizes * TARGET_CHUNKS < lengths).any():
        block_sizes[too_small] *= 2
    fine, coarse = _compute_signatures(texts, block_sizes)
    count_chunks = np.vectorize(len, otypes=[np.int64])
    while (
        too_large := (count_chunks(fine) < MIN_CHUNKS) & (block_sizes > MIN_BLOCK_SIZE)
    ).any():
        block_sizes[too_large] //= 2
        fine[too_large], coarse[too_large] = _compute_signatures(
            texts.filter(too_large), block_sizes[too_large]
        )
    while (too_small := count_chunks(fine) > MAX_CHUNKS).any():
        block_sizes[too_small] *= 2
        fine[too_small], coarse[too_small] = _compute_signatures(
            texts.filter(too_small), block_sizes[too_small]
        )
    parts = (pa.array(part).cast(pa.string()) for part in (block_sizes, fine, coarse))
    return pc.binary_join_element_wise(*parts, ":")


def _compute_signatures(
    texts: pa.Array, block_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the fine signatures at ``block_sizes``, then the coarse ones at twice those sizes."""
    data, offsets = text_bytes(texts)
    hasher = RollingHash(data)
    context_hashes, triggers = _hash_contexts(hasher, offsets, block_sizes)
    for sizes in (block_sizes, 2 * block_sizes):
        bounds = np.union1d(
            offsets, _filter_trigger_points(context_hashes, triggers, offsets, sizes)
        )
        bounds = _split_long_chunks(
            context_hashes, bounds, sizes[_text_index_at(offsets, bounds[:-1])]
        )
        symbols = _encode_chunks(
            hasher.slices(bounds[:-1], bounds[1:]), _text_index_at(offsets, bounds[:-1])
        )
        yield binary_array(symbols, bounds.searchsorted(offsets)).to_numpy(
            zero_copy_only=False
        )


def _hash_contexts(
    hasher: RollingHash, offsets: np.ndarray, block_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the context before each byte, and the positions below the hash threshold.

    The first bytes of a text have no complete context, so they are assigned the maximum hash.
    """
    context_hashes = np.full(offsets[-1] + 1, _MAX_HASH)
    triggers = [offsets[:0]]
    for pos, hashes in hasher.windows(CONTEXT_BYTES):
        context_hashes[pos + CONTEXT_BYTES :][: len(hashes)] = hashes
        lengths = np.diff(offsets.clip(pos, pos + len(hashes)))
        triggers.append(
            np.flatnonzero(hashes < _hash_thresholds(block_sizes).repeat(lengths))
            + pos
            + CONTEXT_BYTES
        )
    context_hashes.put(
        offsets[:, None] + np.arange(CONTEXT_BYTES), _MAX_HASH, mode="clip"
    )
    triggers = np.concatenate(triggers)
    return context_hashes, triggers[context_hashes[triggers] < _MAX_HASH]


def _filter_trigger_points(
    context_hashes: np.ndarray,
    triggers: np.ndarray,
    offsets: np.ndarray,
    block_sizes: np.ndarray,
) -> np.ndarray:
    """Keep trigger points whose hash is below the threshold and does not recur within a block."""
    triggers = triggers[
        context_hashes[triggers]
        < _hash_thresholds(block_sizes)[_text_index_at(offsets, triggers)]
    ]
    triggers = triggers[context_hashes[triggers].argsort(kind="stable")]
    text_idx = _text_index_at(offsets, triggers)
    is_start = mark_run_starts(context_hashes[triggers], text_idx) | (
        np.diff(triggers, prepend=0) >= block_sizes[text_idx]
    )
    run_starts, sizes = find_runs(is_start)
    return triggers[run_starts[sizes == 1]]


def _split_long_chunks(
    context_hashes: np.ndarray, bounds: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Repeatedly split oversized chunks at their minimum context hash, at least one block apart.

    Contexts that recur in the chunk take priority, so edits in repeated content move no boundaries.
    """
    chunks = np.column_stack([bounds[:-1], bounds[1:], block_sizes])
    pending = chunks[np.diff(bounds) > MAX_BLOCKS_PER_CHUNK * block_sizes].tolist()
    split_points = []
    while pending:
        start, stop, block_size = pending.pop()
        inner_hashes = context_hashes[start + block_size : stop - block_size]
        sorted_hashes = np.sort(inner_hashes)
        is_repeated = (sorted_hashes[1:] == sorted_hashes[:-1]) & (
            sorted_hashes[1:] < _MAX_HASH
        )
        candidates = (
            np.flatnonzero(inner_hashes == sorted_hashes[is_repeated.argmax()])
            + start
            + block_size
        )
        while start < stop:
            idx = candidates.searchsorted(start + block_size)
            split_point = int(candidates[idx]) if idx < len(candidates) else stop
            if split_point - start > MAX_BLOCKS_PER_CHUNK * block_size:
                pending.append([start, split_point, block_size])
            split_points.append(start := split_point)
    return np.union1d(bounds, np.array(split_points, np.int64))


def _encode_chunks(chunk_hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Map each chunk hash to a symbol; duplicate chunks in a text cycle through several symbols.

    If duplicates shared one symbol, a single collision would make two repetitive texts similar.
    """
    order = chunk_hashes.argsort(kind="stable")
    occurrence_idx = np.empty_like(chunk_hashes)
    occurrence_idx[order] = concat_ranges(
        0, find_runs(mark_run_starts(chunk_hashes[order], text[order]))[1]
    )
    return _SIGNATURE_ALPHABET[
        splitmix64_mix(chunk_hashes + occurrence_idx % SYMBOLS_PER_REPEAT)
        % len(_SIGNATURE_ALPHABET)
    ]


def _hash_thresholds(block_sizes: np.ndarray) -> np.ndarray:
    return _MAX_HASH // block_sizes.astype(np.uint64)


def _text_index_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return offsets.searchsorted(positions, "right") - 1
