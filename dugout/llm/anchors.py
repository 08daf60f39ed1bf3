"""Find candidate duplicate spans in a corpus, and group those that must be sorted together.

A *window* is any substring of the minimum duplicate length. Its *anchor* (minimizer) is the lowest
hash among its substrings of half that length, so equal windows have equal anchors, and adjacent
windows usually do. A window is a candidate only if its anchor occurs in at least two documents. Its
*topic* is a grouping key: the position of the anchor's first occurrence in the corpus, rounded
down. Equal windows share a topic, and a copied passage splits into a few long single-topic spans.

There is about one anchor per dozen bytes, so records are packed into one row per batch and bucket
for the shuffle. If there are too many buckets to fill those rows, the shuffle takes multiple hops.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dugout.llm.arrays import (
    RollingHash,
    counts_to_run_ids,
    concat_ranges,
    find_runs,
    splitmix64_mix,
    mark_run_starts,
    text_bytes,
)
from dugout.llm.documents import total_bytes
from dugout.llm.workers import SLICE_BYTES, bucket_count, map_buckets, map_partitions

# A span covers windows ``start`` to ``start + count - 1`` of a text; ``to`` is its target bucket.
_LOCATION_FIELDS = [
    ("doc_id", "<i8"),
    ("text_hash", "<i4"),
    ("start", "<i4"),
    ("count", "<i4"),
]
_SPAN_FIELDS = [("anchor", "<u8"), ("to", "<u4"), *_LOCATION_FIELDS]
_RECORD_DTYPES = {
    # Only an anchor's first span in a batch requests its topic. The rest go to the bucket that
    # receives the response. This avoids skew: even a hot anchor sends one request per batch.
    "asks": np.dtype([*_SPAN_FIELDS, ("is_shared", "?")]),
    "waits": np.dtype(_SPAN_FIELDS),
    "answers": np.dtype([*_SPAN_FIELDS, ("topic", "<i8")]),
}
_PACKED_SCHEMA = "bucket bigint, kind string, size bigint, records binary"
_PACKED_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "kind": pa.string(),
        "size": pa.int64(),
        "records": pa.binary(),
    }
)
_SPANS_SCHEMA = "doc_id bigint, text_hash int, start int, count int, topic bigint"

MOST_BUCKETS_PER_HOP = 4096

_TEXT_BYTES_PER_BUCKET = 8 << 20
_MATCH_GROUP_BYTES = 256
_MAX_WINDOWS = 1024


def find_shared_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return spans covering every ``width``-byte window that occurs in at least two documents.

    ``texts`` has ``doc_id``, ``text_hash`` and ``text``. Returns the first two with ``start``,
    ``count`` (number of windows, at most 1024) and ``topic``. May include false positives.
    """
    n_buckets = bucket_count(
        texts.sparkSession, total_bytes(texts), _TEXT_BYTES_PER_BUCKET
    )
    n_hops = max(1, math.ceil(math.log(n_buckets, MOST_BUCKETS_PER_HOP)))
    first_stride, *remaining_strides = (
        math.ceil(n_buckets ** (1 / n_hops)) ** hop for hop in reversed(range(n_hops))
    )

    def route_to_buckets(packed: DataFrame) -> DataFrame:
        for stride in remaining_strides:
            packed = map_buckets(
                packed, partial(_forward_records, stride=stride), _PACKED_SCHEMA
            )
        return packed

    # Sorting also keeps the batches deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text_hash")
    routing = {"n_buckets": n_buckets, "stride": first_stride}
    requests = map_partitions(
        sorted_texts,
        partial(_emit_anchor_requests, width=width, **routing),
        _PACKED_SCHEMA,
    )
    responses = map_buckets(
        route_to_buckets(requests),
        partial(_resolve_anchor_requests, **routing),
        _PACKED_SCHEMA,
    )
    return map_buckets(
        route_to_buckets(responses), _merge_resolved_spans, _SPANS_SCHEMA
    )


def _emit_anchor_requests(
    batches: Iterable[pa.RecordBatch], width: int, n_buckets: int, stride: int
) -> Iterator[pa.RecordBatch]:
    for spans in (spans for batch in batches for spans in _stretches(batch, width)):
        spans["anchor"] %= np.uint64(n_buckets << 32)
        spans = spans.take(spans["anchor"].argsort(kind="stable"))
        spans = spans.compress(
            mark_run_starts(*(spans[name] for name in spans.dtype.names))
        )
        is_first = mark_run_starts(spans["anchor"])
        run_starts, sizes = find_runs(is_first)
        requests = spans.take(run_starts)
        pending = spans.compress(~is_first)
        requests["to"] = requests["anchor"] >> 32
        pending["to"] = (splitmix64_mix(requests["doc_id"]) % n_buckets).repeat(
            sizes - 1
        )
        is_shared = requests["doc_id"] != spans["doc_id"][run_starts + sizes - 1]
        via = int(splitmix64_mix(spans["doc_id"] + spans["start"]).sum())
        yield _pack_records(
            "asks", _build_records("asks", requests, is_shared=is_shared), stride, via
        )
        yield _pack_records("waits", pending, stride, via)


def _stretches(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Yield spans of consecutive windows that share an anchor, one bounded slice at a time."""
    data, offsets = text_bytes(batch["text"])
    for pos in range(0, len(data) - width + 1, SLICE_BYTES):
        anchors = _compute_anchors(data[pos : pos + SLICE_BYTES + width - 1], width)
        is_start = mark_run_starts(anchors)
        is_start[offsets[(offsets >= pos) & (offsets < pos + len(anchors))] - pos] = (
            True
        )
        run_starts, counts = find_runs(is_start)
        starts = pos + run_starts
        text_idx = offsets.searchsorted(starts, "right") - 1
        spans = np.zeros(len(starts), _RECORD_DTYPES["waits"])
        spans["anchor"], spans["start"] = (
            splitmix64_mix(anchors[run_starts]),
            starts - offsets[text_idx],
        )
        spans["count"] = np.minimum(counts, offsets[text_idx + 1] - width + 1 - starts)
        for name in ("doc_id", "text_hash"):
            spans[name] = batch[name].to_numpy()[text_idx]
        yield spans.compress(spans["count"] > 0)


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's anchor, using a sliding minimum whose range doubles on each pass."""
    half_width = max(1, width // 2)
    min_hashes = np.concatenate(
        [hashes for _, hashes in RollingHash(data).windows(half_width)]
    )
    covered, needed = 1, width - half_width + 1
    while covered < needed:
        step = min(covered, needed - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _resolve_anchor_requests(packed: pa.Table, n_buckets: int, stride: int) -> pa.Table:
    requests = _unpack_records("asks", packed)
    order = requests["anchor"].argsort()
    _, sizes = find_runs(mark_run_starts(requests["anchor"][order]))
    requests = requests.take(
        order[(sizes > 1).repeat(sizes) | requests["is_shared"][order]]
    )
    requests = requests.take(
        np.lexsort([requests[name] for name in ("start", "doc_id", "anchor")])
    )
    run_starts, sizes = find_runs(mark_run_starts(requests["anchor"]))
    group_idx = (requests["start"][run_starts] // _MATCH_GROUP_BYTES).astype(np.uint64)
    topic = (
        (splitmix64_mix(requests["doc_id"][run_starts]) + group_idx)
        .view(np.int64)
        .repeat(sizes)
    )
    responses = _build_records(
        "answers",
        requests,
        topic=topic,
        to=splitmix64_mix(requests["doc_id"]) % n_buckets,
    )
    packed_responses = _pack_records(
        "answers", responses, stride, via=packed["bucket"][0].as_py()
    )
    pending = packed.filter(pc.field("kind") == "waits").cast(_PACKED_ARROW_SCHEMA)
    return pa.Table.from_batches([packed_responses, *pending.to_batches()])


def _merge_resolved_spans(packed: pa.Table) -> pa.Table:
    """Join pending spans to responses on anchor, and merge adjacent spans with the same topic."""
    responses = _unpack_records("answers", packed)
    pending = _unpack_records("waits", packed)
    response_idx = pc.index_in(
        pa.array(pending["anchor"]), pa.array(responses["anchor"])
    )
    pending = pending.compress(response_idx.is_valid().to_numpy(zero_copy_only=False))
    pending = _build_records(
        "answers",
        pending,
        topic=responses["topic"][response_idx.drop_null().to_numpy()],
    )
    spans = np.concatenate([responses, pending])
    spans = spans.take(
        np.lexsort([spans[name] for name in ("start", "text_hash", "doc_id")])
    )
    stops = spans["start"] + spans["count"]
    is_first = mark_run_starts(spans["doc_id"], spans["text_hash"], spans["topic"])
    is_first[1:] |= spans["start"][1:] != stops[:-1]
    run_starts, sizes = find_runs(is_first)
    stops = stops[run_starts + sizes - 1]
    n_parts = -((spans["start"][run_starts] - stops) // _MAX_WINDOWS)
    merged = spans.take(run_starts.repeat(n_parts))
    merged["start"] += concat_ranges(0, n_parts) * _MAX_WINDOWS
    merged["count"] = np.minimum(
        stops[counts_to_run_ids(n_parts)] - merged["start"], _MAX_WINDOWS
    )
    return pa.table({name: merged[name] for name in [*dict(_LOCATION_FIELDS), "topic"]})


def _build_records(
    kind: str, source: np.ndarray, **overrides: np.ndarray
) -> np.ndarray:
    records = np.empty(len(source), _RECORD_DTYPES[kind])
    for name in records.dtype.names:
        records[name] = overrides[name] if name in overrides else source[name]
    return records


def _forward_records(packed: pa.Table, stride: int) -> pa.Table:
    via = packed["bucket"][0].as_py()
    return pa.Table.from_batches(
        _pack_records(k, _unpack_records(k, packed), stride, via)
        for k in _RECORD_DTYPES
    )


def _pack_records(
    kind: str, records: np.ndarray, stride: int, via: int
) -> pa.RecordBatch:
    """Pack records into one row per next-hop bucket, within ``stride`` of their target bucket.

    ``via`` is a salt that spreads senders over that range. Bytes are transposed to compress better.
    """
    buckets = records["to"] // stride * stride + via % stride
    order = buckets.astype(np.min_scalar_type(buckets.max(initial=0))).argsort(
        kind="stable"
    )
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    run_starts, sizes = find_runs(mark_run_starts(buckets[order]))
    compress = partial(pa.Codec("lz4_raw").compress, asbytes=True)
    rows = [
        compress(record_bytes[pos : pos + size].T.tobytes())
        for pos, size in zip(run_starts, sizes)
    ]
    columns = [
        buckets[order[run_starts]].astype(np.int64),
        [kind] * len(rows),
        sizes,
        rows,
    ]
    return pa.record_batch(columns, schema=_PACKED_ARROW_SCHEMA)


def _unpack_records(kind: str, packed: pa.Table) -> np.ndarray:
    packed = packed.filter(pc.field("kind") == kind)
    sizes = packed["size"].to_pylist()
    width = _RECORD_DTYPES[kind].itemsize
    record_bytes = np.empty((sum(sizes), width), np.uint8)
    pos = 0
    codec = pa.Codec("lz4_raw")
    for size, row in zip(sizes, packed["records"].to_pylist()):
        byte_planes = np.frombuffer(codec.decompress(row, size * width), np.uint8)
        record_bytes[pos : pos + size], pos = (
            byte_planes.reshape(width, size).T,
            pos + size,
        )
    return record_bytes.ravel().view(_RECORD_DTYPES[kind])
