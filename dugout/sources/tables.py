"""Read the input tables in a data directory using their declared schemas.

Each table is stored as ``NAME.parquet``, either a single file or a directory of files.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.sqltext import quote
from dugout.operators.shape import require_columns
from dugout.session import run_concurrently
from dugout.sources.datasets import RAW_TABLES, TEAMS
from dugout.sources.storage import join_path

SCHEMAS: dict[str, dict[str, str]] = {
    **{
        table: {column.name: column.type for column in dataset.columns}
        for table, dataset in RAW_TABLES.items()
    },
    "team_refreshes": {
        "refresh_id": "bigint",
        "fetched_at": "timestamp",
        **{column.name: column.type for column in TEAMS.columns},
    },
    "api_requests": {
        "request_id": "bigint",
        "dataset": "string",
        "endpoint": "string",
        "params": "array<struct<name:string,value:string>>",
        "queued_at": "timestamp",
    },
    "api_responses": {
        "response_id": "bigint",
        "run_id": "bigint",
        "dataset": "string",
        "endpoint": "string",
        "url": "string",
        "season": "int",
        "sport_id": "bigint",
        "field_list": "string",
        "requested_at": "timestamp",
        "elapsed_ms": "int",
        "status": "int",
        "body": "string",
    },
    "backfill_responses": {
        "response_id": "bigint",
        "url": "string",
        "status": "int",
        "body": "string",
    },
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return join_path(data_dir, f"{table}.parquet")


def table_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's declared columns, raising ``MissingColumnsError`` if any are missing.

    Columns of raw tables may also be named by their JSON paths, such as ``sport.id``.
    """
    # Passing the schema to the reader would silently fill missing columns with nulls.
    df = spark.read.parquet(table_path(data_dir, table))
    if table in RAW_TABLES:
        existing = set(df.columns)
        renames = {
            c.path: c.name for c in RAW_TABLES[table].columns if c.name not in existing
        }
        df = df.withColumnsRenamed(renames) if renames else df
    schema = SCHEMAS[table]
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df, schema, table)
    return df.selectExpr(
        *(
            f"CAST({quote(name)} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables, listing their files concurrently."""
    return run_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )
