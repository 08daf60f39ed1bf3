"""NumPy helpers for vectorized processing of text batches."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd base is invertible modulo 2**64, which allows position-independent slice hashes.
_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_BITS = 21
_BLOCK_SIZE = 1 << _BLOCK_BITS


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array of any dtype at ``offsets`` into Arrow binary values, without copying it."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split values at ``offsets`` into Arrow lists."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def copy_byte_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Copy slices of bytes, which may overlap, into Arrow binary values."""
    view, stops = memoryview(data), starts + sizes
    joined = b"".join(
        [view[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
    )
    return binary_array(np.frombuffer(joined, np.uint8), counts_to_offsets(sizes))


def bounded_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split the texts into slices that exceed ``max_bytes`` by at most their last text's size."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        mark_run_starts(counts_to_offsets(lengths)[:-1] // max_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    counts.cumsum(out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for all starts and counts."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(counts)


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.arange(len(counts)).repeat(counts)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a boolean mask of run starts."""
    starts = is_start.nonzero()[0]
    sizes = -starts
    sizes[:-1] += starts[1:]
    sizes[-1:] += len(is_start)
    return starts, sizes


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute 64-bit integers uniformly over their range."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class RollingHash:
    """Non-cryptographic polynomial hash of any slice of a buffer, computed in constant time.

    Stores one prefix sum per byte; all other work is done in fixed-size blocks.
    """

    def __init__(self, data: np.ndarray):
        n_blocks = len(data) // _BLOCK_SIZE + 1
        self._sums = np.zeros(len(data) + 1, np.uint64)
        for pos, factor in zip(
            range(0, len(data), _BLOCK_SIZE), _base_powers(_BLOCK_SIZE, n_blocks)
        ):
            block = data[pos : pos + _BLOCK_SIZE] + np.uint16(1)
            self._sums[pos + 1 : pos + _BLOCK_SIZE + 1] = (
                block * _base_powers(1, _BLOCK_SIZE)[: len(block)] * factor
            )
        self._sums.cumsum(out=self._sums)
        self._by_block = _base_powers(-_BLOCK_SIZE, n_blocks)
        self._in_block = _base_powers(-1, _BLOCK_SIZE)

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash ``data[start:stop]`` for all starts and stops."""
        shifts = (
            self._by_block[starts >> _BLOCK_BITS]
            * self._in_block[starts & (_BLOCK_SIZE - 1)]
        )
        return splitmix64_mix((self._sums[stops] - self._sums[starts]) * shifts)

    def windows(self, width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Hash every ``width``-byte sliding window; yield each block's start offset and hashes."""
        for pos, shift in zip(
            range(0, len(self._sums) - width, _BLOCK_SIZE), self._by_block
        ):
            sums = self._sums[pos : pos + _BLOCK_SIZE + width]
            sums = sums[width:] - sums[:-width]
            yield pos, splitmix64_mix(sums * self._in_block[: len(sums)] * shift)


@lru_cache(maxsize=8)
def _base_powers(step: int, count: int) -> np.ndarray:
    """Return the hash base raised to ``step``, ``2 * step`` and so on, modulo 2**64."""
    return np.full(count, pow(_HASH_BASE, step, 1 << 64), np.uint64).cumprod()
