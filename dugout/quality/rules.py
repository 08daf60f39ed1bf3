"""Contract validation reports: failure counts by rule, quarantined rows and duplicate values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr

from dugout.operators.contracts import FAILED_RULES, quarantine_rows
from dugout.operators.shape import union_labelled, unpivot_as_text
from dugout.plans.builds import (
    TABLES,
    DEFAULT_REPAIRS,
    LeagueRepairOptions,
    build_checked_table,
    build_checked_tables,
)
from dugout.plans.contracts import CONTRACTS
from dugout.session import run_concurrently
from dugout.sources.storage import join_path, output_folder, stage, write_table


def validation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
) -> DataFrame:
    """Count validation failures per rule across all seven tables in a single report.

    ``n_only`` counts the rows that fail only that rule. ``n_rows`` is the table's total row count.
    """

    def count_by_failed_rules(table: str) -> DataFrame:
        counts_df = (
            build_checked_table(spark, data_dir, table, repairs)
            .groupBy(FAILED_RULES)
            .count()
        )
        return stage(counts_df, f"verdicts-{table}")

    counts_df = union_labelled(
        run_concurrently(spark, count_by_failed_rules, TABLES), "table_name"
    )
    totals_df = counts_df.groupBy("table_name").agg(F.sum("count").alias("n_rows"))
    failures_df = (
        counts_df.withColumn("rule_name", explode(FAILED_RULES))
        .groupBy("table_name", "rule_name")
        .agg(
            expr("sum(count) AS n_failed"),
            expr(f"sum(IF(size({FAILED_RULES}) = 1, count, 0)) AS n_only"),
        )
    )
    return failures_df.join(totals_df, "table_name")


def quarantine_invalid_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
) -> DataFrame:
    """Quarantine invalid rows from all seven tables for review, each as a JSON ``record``.

    Rows are written to ``quarantine/table_name=NAME``, overwriting any previous output.
    """
    quarantine_dir = join_path(
        output_folder(spark, out_dir, "quarantine"), "quarantine"
    )

    def quarantine_table(table: str) -> DataFrame:
        columns = CONTRACTS[table].columns
        invalid_df = quarantine_rows(
            build_checked_table(spark, data_dir, table, repairs)
        ).selectExpr(
            f"{columns[0]} AS entity_id",
            f"CAST({'season' if 'season' in columns else 'NULL'} AS BIGINT) AS season",
            FAILED_RULES,
            f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false')) AS record",
        )
        return write_table(invalid_df, join_path(quarantine_dir, f"table_name={table}"))

    return union_labelled(
        run_concurrently(spark, quarantine_table, TABLES), "table_name"
    )


def unique_value_collisions(
    spark: SparkSession,
    data_dir: str,
    *,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
) -> DataFrame:
    """Return the values that still violate a uniqueness constraint after repairs.

    ``n_ids`` distinguishes duplicates of one record from different records that share a value.
    """
    constrained_tables = [
        name for name, contract in CONTRACTS.items() if contract.unique_columns
    ]
    values_by_table = {}
    for name, checked_df in build_checked_tables(
        spark, data_dir, constrained_tables, repairs=repairs
    ).items():
        df = checked_df.withColumnRenamed(CONTRACTS[name].columns[0], "id")
        unique_columns = CONTRACTS[name].unique_columns
        values_by_table[name] = unpivot_as_text(
            df, ["id"], unique_columns, "column_name", "value"
        )
    return (
        union_labelled(values_by_table, "table_name")
        .filter("value IS NOT NULL")
        .groupBy("table_name", "column_name", "value")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("id").alias("n_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .filter("n_rows > 1")
    )
