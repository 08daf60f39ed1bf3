"""Assign global row numbers without moving all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from dugout.sources.storage import stage

# monotonically_increasing_id stores the row offset in these low bits and the partition ID above.
_ROW_OFFSET_BITS = 33


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Add ``rank_col``, a 1-based row number ordered by ``order_by``.

    Each range partition is numbered independently, and only the partition sizes are collected.
    Tied rows share a partition and are numbered in arbitrary order, so end ``order_by`` with a
    unique key. ``df`` is read twice; stage it first if it is expensive to compute.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = stage(
        sorted_df.withColumn(rank_col, monotonically_increasing_id()), "ranks"
    )
    partition_id = shiftright(rank_col, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    start_ranks = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    start_rank = from_json(lit(str(list(start_ranks))), "array<bigint>")[partition_id]
    return indexed.withColumn(
        rank_col, start_rank + col(rank_col) % (1 << _ROW_OFFSET_BITS)
    )
