"""Fill missing values and correct inconsistent ones. Chain repairs with ``DataFrame.transform``.

A comparison with null never triggers a repair, so missing values are left for contract validation
to report rather than being masked.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from dugout.functions.parsing import contains_match
from dugout.functions.sqltext import literal, quote
from dugout.operators.repeats import flag_repeats


def fill_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a constant per column, such as a default value or a sentinel key."""
    return rows.withColumns(
        {
            column: coalesce(quote(column), lit(value))
            for column, value in defaults.items()
        }
    )


def drop_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``; unlike ``dropna``, allows predicate pushdown."""
    return rows.filter(
        " AND ".join(f"{quote(column)} IS NOT NULL" for column in columns)
    )


def fill_from_column(rows: DataFrame, column: str, source: str) -> DataFrame:
    """Fill nulls in ``column`` from the ``source`` column."""
    return _replace(rows, column, f"{quote(column)} IS NULL", quote(source))


def fill_date_offset(rows: DataFrame, column: str, source: str, days: int) -> DataFrame:
    """Fill null dates in ``column`` with the ``source`` date plus ``days``."""
    offset_date = f"date_add({quote(source)}, {days:d})"
    return _replace(rows, column, f"{quote(column)} IS NULL", offset_date)


def clamp_to_column(rows: DataFrame, column: str, bound: str) -> DataFrame:
    """Cap ``column`` at the value of the ``bound`` column."""
    return _replace(rows, column, f"{quote(column)} > {quote(bound)}", quote(bound))


def trim_overlap(rows: DataFrame, end: str, next_start: str) -> DataFrame:
    """Set ``end`` to the day before ``next_start`` where it is later than ``next_start``."""
    day_before = f"date_sub({quote(next_start)}, 1)"
    return _replace(rows, end, f"{quote(end)} > {quote(next_start)}", day_before)


def null_inverted_end(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Set ``end`` to null where it is earlier than ``start``."""
    return _replace(rows, end, f"{quote(end)} < {quote(start)}", "NULL")


def bump_where_matches(
    rows: DataFrame, column: str, text: str, pattern: str, delta: int = 1
) -> DataFrame:
    """Add ``delta`` to ``column`` where ``text`` contains ``pattern``, unless it would overflow."""
    incremented = f"coalesce(try_add({quote(column)}, {delta:d}), {quote(column)})"
    return _replace(rows, column, contains_match(quote(text), pattern), incremented)


def fill_missing_label(
    rows: DataFrame, label: str, parent_label: str, id_column: str
) -> DataFrame:
    """Fill null labels with ``PARENT(ID)``; they stay null if the parent label is null."""
    fallback = f"{quote(parent_label)} || '(' || {quote(id_column)} || ')'"
    return _replace(rows, label, f"{quote(label)} IS NULL", fallback)


def disambiguate_labels(
    rows: DataFrame, label: str, qualifier: str, current: str
) -> DataFrame:
    """Rewrite duplicate labels as ``LABEL (QUALIFIER)``.

    Rows whose qualifier is ``current`` or null keep the original label.
    """
    flagged = flag_repeats(rows, {"_is_shared": [label]})
    is_outdated = (
        f"_is_shared AND CAST({quote(qualifier)} AS STRING) <> {literal(current)}"
    )
    qualified_label = f"{quote(label)} || ' (' || {quote(qualifier)} || ')'"
    return _replace(flagged, label, is_outdated, qualified_label).drop("_is_shared")


def _replace(rows: DataFrame, column: str, condition: str, value: str) -> DataFrame:
    return rows.withColumn(column, expr(f"IF({condition}, {value}, {quote(column)})"))
