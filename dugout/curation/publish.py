"""Publish checked tables: passing rows to ``curated/NAME``, failing rows to ``rejected/NAME``."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dugout.functions.sqltext import literal
from dugout.operators.contracts import (
    FAILED_RULES,
    as_checked,
    passing_rows,
    quarantine_rows,
    raise_on_failures,
)
from dugout.operators.shape import union_by_name, union_labelled
from dugout.session import run_concurrently
from dugout.sources.storage import join_path, stage, write_table


def curated_path(out_dir: str, table: str) -> str:
    """Return the output path for a table's passing rows."""
    return join_path(out_dir, "curated", table)


def rejected_path(out_dir: str, table: str) -> str:
    """Return the quarantine path for a table's failing rows and their failed rules."""
    return join_path(out_dir, "rejected", table)


def publish(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    out_dir: str,
    strict: bool = False,
    tolerated: Collection[str] = (),
    *,
    stage_first: bool = True,
) -> dict[str, DataFrame]:
    """Write checked tables, overwriting previous output, and return them read back from storage.

    Strict mode raises ``ContractViolationError`` and publishes nothing if a row violates a rule
    that is not in ``tolerated``.

    Each table is read more than once, so it is staged first rather than cached in executor
    memory. ``stage_first`` can be disabled for tables that only add a lookup to materialized rows.
    """

    def publish_table(name: str) -> DataFrame:
        rejected_df = write_table(
            quarantine_rows(tables[name]), rejected_path(out_dir, name)
        )
        valid_df = write_table(passing_rows(tables[name]), curated_path(out_dir, name))
        return as_checked(valid_df).unionByName(rejected_df)

    if stage_first:
        tables = run_concurrently(
            spark, lambda name: stage(tables[name], "to-publish"), tables
        )
    if strict:
        raise_on_failures(tables, tolerated)
    return run_concurrently(spark, publish_table, tables)


def count_rows(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    label_col: str,
    conditions: Mapping[str, str],
) -> DataFrame:
    """Return one row of counts per checked table, in input order and including empty tables.

    ``label_col`` holds the table name. ``conditions`` maps each count column to a SQL predicate
    on ``failed_rules``.
    """
    check_results = union_labelled(
        {name: df.select(FAILED_RULES) for name, df in tables.items()}, label_col
    )
    names_expr = (
        f"posexplode(array({', '.join(map(literal, tables))})) AS (_place, {label_col})"
    )
    placeholders = spark.range(1, numPartitions=1).selectExpr(names_expr)
    aggregates = [
        expr(f"count_if({FAILED_RULES} IS NOT NULL AND ({condition})) AS {column}")
        for column, condition in conditions.items()
    ]
    by_table = union_by_name([check_results, placeholders]).groupBy(label_col)
    counts = by_table.agg(F.max("_place").alias("_place"), *aggregates)
    return counts.coalesce(1).sortWithinPartitions("_place").drop("_place")
