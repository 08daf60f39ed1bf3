"""Enforce referential integrity across checked tables.

These checks take and return checked tables (see ``contracts``) and only consider rows that are
still valid: a row that has already failed is neither checked again nor counted as a key match.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit

from dugout.functions.sqltext import literal, quote
from dugout.operators.contracts import (
    FAILED_RULES,
    PASSES,
    passing_rows,
    raise_on_failures,
)
from dugout.operators.joins import JoinKey, lookup_join, unmatched_keys
from dugout.operators.shape import union_by_name
from dugout.sources.storage import stage


def shared_keys(tables: Iterable[DataFrame], key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` that occur in every table."""
    name = quote(key)
    tagged = [
        table.selectExpr(name, f"{1 << i}L AS _table_bit")
        for i, table in enumerate(tables)
    ]
    masks = union_by_name(tagged).groupBy(name).agg(bit_or("_table_bit").alias("_seen"))
    return masks.filter(
        f"{name} IS NOT NULL AND bit_count(_seen) = {len(tagged)}"
    ).select(name)


def keys_with_sentinel(df: DataFrame, key: str, sentinel: int) -> DataFrame:
    """Return the table's keys plus a sentinel key that represents "unassigned"."""
    sentinel_df = df.sparkSession.range(sentinel, sentinel + 1, numPartitions=1)
    return df.select(quote(key)).union(sentinel_df)


def check_foreign_key(
    checked: DataFrame,
    ref_keys: DataFrame,
    on: JoinKey,
    rule: str,
    unless: str = "false",
) -> DataFrame:
    """Mark valid rows as failing ``rule`` if their key is not in ``ref_keys``.

    Null keys never match. Rows that meet the SQL condition ``unless`` are exempt.

    Unmatched keys are computed from the distinct keys and staged eagerly. As long as they are few
    enough to broadcast, full rows are not shuffled, regardless of reference table size or key
    skew. Stage the input first if it is expensive to compute.
    """
    needs_match = f"{PASSES} AND ({unless}) IS NOT TRUE"
    orphan_keys = stage(
        unmatched_keys(checked.filter(needs_match), ref_keys, on), "unknown-keys"
    )
    orphan_flags = orphan_keys.withColumn("_is_unknown", lit(True))
    flagged = lookup_join(checked, orphan_flags, orphan_keys.columns, nulls_match=True)
    failures = expr(
        f"IF(_is_unknown AND {needs_match}, array({literal(rule)}), {FAILED_RULES})"
    )
    return flagged.withColumn(FAILED_RULES, failures).drop("_is_unknown")


def filter_collection(
    tables: Mapping[str, DataFrame], key: str, rules: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Mark rows in each table as failed if their key is missing from any other table.

    ``rules`` maps each table to the rule name to report; the default is ``shared_key``. The shared
    keys are staged eagerly so they are computed only once, and each table's full rows are joined
    only to its unmatched keys. Stage the inputs first if they are expensive to compute.
    """
    common_keys = stage(
        shared_keys(map(passing_rows, tables.values()), key), "shared-keys"
    )
    return {
        name: check_foreign_key(
            checked, common_keys, key, rules[name] if rules else "shared_key"
        )
        for name, checked in tables.items()
    }


def validate_foreign_keys(
    tables: Mapping[str, DataFrame], ref_keys: DataFrame, key: str
) -> None:
    """Raise ``ContractViolationError`` if any checked row is invalid or has an unmatched key."""
    raise_on_failures(
        {
            name: check_foreign_key(checked, ref_keys, key, f"foreign_key:{key}")
            for name, checked in tables.items()
        }
    )
