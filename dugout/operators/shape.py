"""Reshape DataFrames: select, rename, flatten, cast, union and unpivot."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from dugout.errors import MissingColumnsError
from dugout.functions.parsing import iso_date
from dugout.functions.sqltext import literal, quote


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` if any of ``columns`` is missing (case-sensitive)."""
    existing_cols = set(df.columns)
    missing_cols = [column for column in columns if column not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(table_name, missing_cols)


def select_rename(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_map``, preserving the mapping's order."""
    return df.selectExpr(
        *(f"{quote(old)} AS {quote(new)}" for old, new in column_map.items())
    )


def cast_by_pattern(
    df: DataFrame, pattern: str, convert: Callable[[str], str] = iso_date
) -> DataFrame:
    """Convert every column whose name contains a match for ``pattern``, by default to a date."""
    matching_cols = [column for column in df.columns if re.search(pattern, column)]
    return df.withColumns(
        {column: expr(convert(quote(column))) for column in matching_cols}
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested structs into one ``parent.child`` column per field. Arrays are unchanged."""
    aliases = {
        ".".join(map(quote, path)): quote(".".join(path))
        for path in _leaf_field_paths(df.schema)
    }
    return df.selectExpr(*(f"{field} AS {alias}" for field, alias in aliases.items()))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS {quote(label_col)}", "*")
        for name, df in dfs.items()
    )


def unpivot_as_text(
    df: DataFrame,
    id_cols: Iterable[str],
    columns: Iterable[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``columns`` to long format, casting to strings so that their types may differ."""
    casts = [
        expr(f"CAST({quote(column)} AS STRING) AS {quote(column)}")
        for column in columns
    ]
    return df.unpivot([quote(column) for column in id_cols], casts, name_col, value_col)


def _leaf_field_paths(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_field_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)
