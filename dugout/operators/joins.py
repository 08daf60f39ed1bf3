"""Skew-tolerant joins.

No broadcast hints are used. Spark broadcasts a side if it is small enough; otherwise it shuffles
both, and adaptive query execution (AQE) splits skewed partitions into several tasks.

AQE can only do that when both sides come directly from a shuffle. A side that was just aggregated
on the join key is already partitioned by it and is not shuffled again, which leaves a hot key in
a single task. These joins always include a null-safe comparison, which makes Spark partition by a
derived key, so the aggregated side gets its own shuffle and therefore runtime size statistics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from dugout.functions.sqltext import quote

JoinKey = str | Sequence[str] | Mapping[str, str]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKey,
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add the non-key columns of ``table`` to the matching ``rows``.

    ``on`` names the join key columns, or maps columns of ``rows`` to columns of ``table``. ``rows``
    may be skewed; ``table`` should be aggregated to one row per key.
    """
    key_pairs = _key_pairs(on)
    left_keys = [quote(column) for column in key_pairs]
    right_keys = [f"_key_{index}" for index in range(len(key_pairs))]
    operator = "<=>" if nulls_match else "="
    conditions = [
        f"{left} {operator} {right}" for left, right in zip(left_keys, right_keys)
    ]
    if not nulls_match:
        conditions.append(f"{left_keys[0]} <=> {right_keys[0]}")
    renamed = table.withColumnsRenamed(dict(zip(key_pairs.values(), right_keys)))
    return rows.join(renamed, expr(" AND ".join(conditions)), how).drop(*right_keys)


def semi_join(rows: DataFrame, table: DataFrame, on: JoinKey) -> DataFrame:
    """Keep the rows whose key occurs at least once in ``table``."""
    return lookup_join(rows, _distinct_keys(table, on), on, "left_semi")


def anti_join(rows: DataFrame, table: DataFrame, on: JoinKey) -> DataFrame:
    """Keep the rows whose key is null or does not occur in ``table``."""
    return lookup_join(rows, _distinct_keys(table, on), on, "left_anti")


def flag_match(rows: DataFrame, table: DataFrame, on: JoinKey, flag: str) -> DataFrame:
    """Add a Boolean column ``flag`` indicating whether the row's key occurs in ``table``."""
    keys = _distinct_keys(table, on).withColumn(flag, lit(True))
    return lookup_join(rows, keys, on).withColumn(flag, isnotnull(flag))


def unmatched_keys(rows: DataFrame, table: DataFrame, on: JoinKey) -> DataFrame:
    """Return the distinct keys of ``rows`` that contain a null or do not occur in ``table``."""
    return anti_join(rows.select(*map(quote, _key_pairs(on))).distinct(), table, on)


def _distinct_keys(table: DataFrame, on: JoinKey) -> DataFrame:
    return table.select(*map(quote, _key_pairs(on).values())).distinct()


def _key_pairs(on: JoinKey) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {column: column for column in ([on] if isinstance(on, str) else on)}
