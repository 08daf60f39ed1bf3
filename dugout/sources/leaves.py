"""Flatten the records of usable responses without a predefined schema.

A record's *leaves* are its non-null fields, found by traversing nested objects but not arrays.
Spark has no recursive expressions and its variant type does not preserve number formatting, so
each response body is traversed in Python. All other processing runs in Spark.
"""

import json
import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

LEAVES_PER_BATCH = 100_000

Leaf = tuple[str, str]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flatten_records(usable_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per object in each response's record array, retaining ``keep_columns``.

    ``record_no`` is the object's array index. ``leaves`` maps each dotted path to its
    ``kind`` (string, boolean, integer, decimal or list) and its ``value`` as a string.
    """
    added_columns_ddl = (
        "record_no int, leaves map<string, struct<kind: string, value: string>>"
    )
    schema = StructType(
        [
            *usable_df.select(*keep_columns).schema,
            *StructType.fromDDL(added_columns_ddl),
        ]
    )
    return usable_df.select(*keep_columns, "endpoint", "body").mapInArrow(
        _flatten_batches, schema
    )


def count_leaves(usable_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return a partially aggregated leaf ``count`` per ``group_by``, ``path`` and ``kind``.

    Rows with a null path hold record counts. Leaf values are never emitted from the task.
    """
    added_columns_ddl = "path string, kind string, count bigint"
    schema = StructType(
        [*usable_df.select(*group_by).schema, *StructType.fromDDL(added_columns_ddl)]
    )
    return usable_df.select(*group_by, "endpoint", "body").mapInArrow(
        _count_batches, schema
    )


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough_batch = batch.drop_columns(["endpoint", "body"])
        records, n_leaves = [], 0
        for record in _iter_records(batch):
            records.append(record)
            n_leaves += len(record[-1])
            if n_leaves >= LEAVES_PER_BATCH:
                yield _to_batch(passthrough_batch, records)
                records, n_leaves = [], 0
        if records:
            yield _to_batch(passthrough_batch, records)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_batch, first_index_by_key, counts = (
            batch.drop_columns(["endpoint", "body"]),
            {},
            Counter(),
        )
        keys = zip(*(column.to_pylist() for column in key_batch.columns))
        group_indices = [
            first_index_by_key.setdefault(key, row_index)
            for row_index, key in enumerate(keys)
        ]
        for row_index, _, leaves in _iter_records(batch):
            group_index = group_indices[row_index]
            counts[group_index, None, None] += 1
            counts.update(
                [(group_index, path, leaf[0]) for path, leaf in leaves.items()]
            )
        if counts:
            row_indices, paths, kinds = map(list, zip(*counts))
            yield (
                key_batch.take(pa.array(row_indices))
                .append_column("path", _to_string_array(paths))
                .append_column("kind", _to_string_array(kinds))
                .append_column("count", pa.array(counts.values(), pa.int64()))
            )


def _iter_records(batch: pa.RecordBatch) -> Iterator[tuple[int, int, dict[str, Leaf]]]:
    """Yield the batch row index, array index and leaves of each record in a batch."""
    # A usable body can be nested 1,000 levels deep, and arrays are serialized recursively.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 5000))
    # Decode numbers directly to leaf tuples to preserve their original formatting.
    decoder = json.JSONDecoder(
        parse_int=lambda digits: ("integer", digits),
        parse_float=lambda digits: ("decimal", digits),
    )
    for row_index, (endpoint, body) in enumerate(zip(batch["endpoint"], batch["body"])):
        for record_no, element in enumerate(
            decoder.decode(body.as_py())[endpoint.as_py()]
        ):
            if isinstance(element, dict):
                yield row_index, record_no, _extract_leaves(element)


def _extract_leaves(record: dict) -> dict[str, Leaf]:
    leaves = {}
    stack = [("", record)]
    while stack:
        prefix, fields = stack.pop()
        for name, value in fields.items():
            if isinstance(value, str):
                leaves[prefix + name] = ("string", value)
            elif isinstance(value, tuple):
                leaves[prefix + name] = value
            elif isinstance(value, dict):
                stack.append((f"{prefix}{name}.", value))
            elif isinstance(value, bool):
                leaves[prefix + name] = ("boolean", "true" if value else "false")
            elif isinstance(value, list):
                leaves[prefix + name] = ("list", _to_json_text(value))
    return leaves


def _to_json_text(value: object) -> str:
    """Serialize a decoded value as compact JSON, preserving the original number formatting."""
    if isinstance(value, tuple):
        return value[1]
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(k)}:{_to_json_text(v)}" for k, v in value.items()
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def _to_batch(
    passthrough_batch: pa.RecordBatch, records: list[tuple[int, int, dict]]
) -> pa.RecordBatch:
    row_indices, record_nos, leaf_maps = zip(*records)
    offsets, paths, leaves = [0], [], []
    for leaf_map in leaf_maps:
        paths += leaf_map
        leaves += leaf_map.values()
        offsets.append(len(paths))
    kinds = _to_string_array([kind for kind, _ in leaves])
    values = _to_string_array([value for _, value in leaves])
    items = pa.StructArray.from_arrays([kinds, values], ["kind", "value"])
    return (
        passthrough_batch.take(pa.array(row_indices))
        .append_column("record_no", pa.array(record_nos, pa.int32()))
        .append_column(
            "leaves", pa.MapArray.from_arrays(offsets, _to_string_array(paths), items)
        )
    )


def _to_string_array(texts: list[str | None]) -> pa.Array:
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        # JSON can contain escaped lone surrogates. Replace them with "?" to match Spark's parser.
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.string()
        )
