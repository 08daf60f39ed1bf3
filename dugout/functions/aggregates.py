"""Aggregate functions that select one row per group without sorting the group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from dugout.functions.sqltext import quote


def first_in_order(columns: Sequence[str]) -> Column:
    """Return the group's first row as a struct, ordered by ``columns`` ascending, nulls last."""
    quoted_cols = [quote(column) for column in columns]
    sort_keys = ", ".join(f"{name} IS NULL, {name}" for name in quoted_cols)
    return expr(f"min_by(struct({', '.join(quoted_cols)}), struct({sort_keys}))")


def weighted_mode(value: str, weight: str) -> Column:
    """Return the non-null value with the highest weight, breaking ties by the lowest value.

    The group must contain one row per value. Values without a positive weight are ignored.
    """
    value, weight = quote(value), quote(weight)
    sort_key = (
        f"IF({value} IS NOT NULL AND {weight} > 0, struct(-{weight}, {value}), NULL)"
    )
    return expr(f"min_by({value}, {sort_key})")
