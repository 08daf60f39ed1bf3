"""Compute the mode (most frequent value) per key, for imputation and canonicalization.

Counts are aggregated by key and value before they are compared. ``F.mode`` would instead hold all
the distinct values of a key in one task's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    sort_array,
)

from dugout.functions.aggregates import weighted_mode
from dugout.functions.sqltext import quote
from dugout.operators.joins import lookup_join


def count_values_by_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Count rows per key and value as ``n_votes``, excluding null keys but not null values."""
    keyed_rows = df.filter(isnotnull(quote(key)))
    return keyed_rows.groupBy(quote(key), quote(column)).agg(
        count("*").alias("n_votes")
    )


def mode_non_null(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return each key's most frequent non-null value, if any; ties use the lowest value."""
    value_counts = count_values_by_key(df.filter(isnotnull(quote(column))), key, column)
    return value_counts.groupBy(quote(key)).agg(
        weighted_mode(column, "n_votes").alias(column)
    )


def impute_by_mode(df: DataFrame, key: str, column: str) -> DataFrame:
    """Fill nulls in ``column`` with the most frequent value for the row's key.

    Only rows with a null are joined, so the remaining rows avoid a shuffle.
    """
    is_null = isnull(quote(column))
    imputed = lookup_join(
        df.filter(is_null).drop(column), mode_non_null(df, key, column), key
    )
    return df.filter(~is_null).unionByName(imputed)


def flag_modes(counts: DataFrame, key: str) -> DataFrame:
    """Add a ``wins`` column that is true for every value with its key's highest ``n_votes``."""
    maxima = counts.groupBy(quote(key)).agg(F.max("n_votes").alias("_highest"))
    flagged = lookup_join(counts, maxima, key).withColumn(
        "wins", expr("n_votes <=> _highest")
    )
    return flagged.drop("_highest")


def concat_modes(
    counts: DataFrame, key: str, column: str, separator: str = " | "
) -> DataFrame:
    """Concatenate each key's modes into one sorted, delimited string.

    Null can be a mode but is omitted from the string, so a key whose only mode is null gets ``''``.
    """
    modes = flag_modes(counts, key).filter("wins")
    concat_expr = array_join(sort_array(collect_list(quote(column))), separator)
    return modes.groupBy(quote(key)).agg(concat_expr.alias(column))


def canonicalize_by_mode(
    df: DataFrame, counts: DataFrame, key: str, column: str
) -> DataFrame:
    """Overwrite ``column`` in every row with the ``concat_modes`` result for its key."""
    return lookup_join(df.drop(column), concat_modes(counts, key, column), key)
