"""Schema discovery for API responses: fields, inferred types and year-over-year schema drift."""

from urllib.parse import quote as url_quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    expr,
    from_json,
    inline,
    lag,
    lead,
    sort_array,
    to_json,
    transform_values,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from dugout.operators.joins import lookup_join
from dugout.session import run_concurrently
from dugout.sources.leaves import count_leaves, flatten_records
from dugout.sources.responses import get_usable_responses
from dugout.sources.storage import join_path, output_folder, stage, write_table
from dugout.sources.tables import read_table

# Spark types for wide table columns. All other types are stored as strings, with lists as JSON.
_WIDE_TYPES = {"integer": LongType(), "decimal": DoubleType(), "boolean": BooleanType()}

_RECORD_KEY = ("response_id", "record_no")
_RESERVED_NAMES = ("", "dataset", *_RECORD_KEY)

_COLUMN_TYPE = """CASE
    WHEN size(kinds) = 1 THEN kinds[0]
    WHEN kinds = array('decimal', 'integer') THEN 'decimal'
    ELSE 'string'
END"""


def flatten_response_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten records with arbitrary schemas, keeping every field found in any response.

    Each dataset is written to ``wide/dataset=NAME`` with one typed column per dotted path. The
    result has one row per leaf field, with a null ``value`` for decimals and lists.
    """
    out_dir = output_folder(spark, out_dir, "flatten")
    id_cols = ["dataset", "response_id"]
    usable_df = get_usable_responses(read_table(spark, data_dir, "api_responses"))
    records_df = write_table(
        flatten_records(usable_df, id_cols), join_path(out_dir, "records")
    )
    _write_wide_tables(records_df, join_path(out_dir, "wide"))
    return records_df.selectExpr(
        *id_cols, "record_no", "explode(leaves) AS (path, leaf)"
    ).selectExpr(
        *id_cols,
        "record_no",
        "path",
        "leaf.kind",
        "IF(leaf.kind IN ('decimal', 'list'), NULL, leaf.value) AS value",
    )


def build_wide_tables(records_df: DataFrame) -> dict[str, DataFrame]:
    """Pivot the output of ``flatten_records`` into typed columns, one table per ``dataset``."""
    values_json = to_json(transform_values("leaves", lambda _, leaf: leaf["value"]))

    def pivot_dataset(dataset: str, columns: dict[str, StructField]) -> DataFrame:
        # Parse once to populate all columns; a lookup per column would rescan the map each time.
        json_schema = StructType([StructField(path, StringType()) for path in columns])
        fields = from_json(values_json, json_schema).cast(
            StructType(list(columns.values()))
        )
        dataset_df = records_df.filter(col("dataset") == dataset)
        return dataset_df.select(
            *_RECORD_KEY, *([inline(array(fields))] if columns else [])
        )

    return {
        name: pivot_dataset(name, columns)
        for name, columns in _infer_wide_columns(records_df).items()
    }


def infer_response_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's fields with their occurrence counts and observed types.

    ``column_type`` is the narrowest type compatible with all of a field's observed types.
    """
    usable_df = get_usable_responses(read_table(spark, data_dir, "api_responses"))
    counts_df = _count_leaves(usable_df, ["dataset"])
    totals_df = counts_df.filter("path IS NULL").selectExpr(
        "dataset", "n_present AS n_records"
    )
    fields_df = lookup_join(counts_df.filter("path IS NOT NULL"), totals_df, "dataset")
    return fields_df.selectExpr(
        "dataset",
        "path",
        "n_records",
        "n_present",
        "kinds",
        f"{_COLUMN_TYPE} AS column_type",
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a field is added to or removed from a yearly listing.

    Each year is compared with the nearest earlier year that has records. Responses to requests
    for a subset of fields are excluded because they do not reflect the listing's full schema.
    """
    responses_df = read_table(spark, data_dir, "api_responses")
    usable_df = get_usable_responses(
        responses_df.filter("season IS NOT NULL AND field_list IS NULL")
    )
    counts_df = _count_leaves(usable_df, ["dataset", "season"])

    # There is one null-path row for each year that has records.
    window = Window.partitionBy("dataset").orderBy("season")
    seasons_df = counts_df.filter("path IS NULL").select(
        "dataset",
        "season",
        lag("season").over(window).alias("before"),
        lead("season").over(window).alias("after"),
    )
    fields_df = lookup_join(
        counts_df.filter("path IS NOT NULL"), seasons_df, ["dataset", "season"]
    )
    # Each occurrence of a field emits two candidate events: appeared this season, vanished in the
    # next. Two candidates for the same season cancel out, since the field is present in both years.
    candidates_df = fields_df.selectExpr(
        "dataset",
        "path",
        "n_present",
        "stack(2, season, before, 'appeared', after, season, 'vanished')"
        " AS (season, previous_season, drift)",
    )
    return (
        candidates_df.filter("season IS NOT NULL AND previous_season IS NOT NULL")
        .groupBy("dataset", "season", "path", "previous_season")
        .agg(
            F.max("drift").alias("drift"),
            F.max("n_present").alias("n_present"),
            count("*").alias("n_claims"),
        )
        .filter("n_claims = 1")
        .drop("n_claims")
    )


def _count_leaves(usable_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return ``n_present`` and ``kinds`` per group and path; the null path holds the record count.

    The counts are staged so that reusing them does not reparse the response bodies.
    """
    return stage(
        _summarize_paths(count_leaves(usable_df, group_cols), group_cols), "leaf-counts"
    )


def _summarize_paths(counts_df: DataFrame, group_cols: list[str]) -> DataFrame:
    return counts_df.groupBy(*group_cols, "path").agg(
        F.sum("count").alias("n_present"),
        sort_array(collect_set("kind")).alias("kinds"),
    )


def _write_wide_tables(records_df: DataFrame, out_dir: str) -> None:
    tables = build_wide_tables(records_df)
    # Schemas differ by dataset, so create an empty table and write each partition separately.
    write_table(records_df.limit(0), out_dir, partition_by=["dataset"])

    def write_partition(dataset: str) -> None:
        tables[dataset].write.parquet(
            join_path(out_dir, f"dataset={url_quote(dataset, safe='')}")
        )

    run_concurrently(records_df.sparkSession, write_partition, tables)


def _infer_wide_columns(records_df: DataFrame) -> dict[str, dict[str, StructField]]:
    """Map each dataset's field paths to wide table columns. Only paths and types are collected."""
    leaves_df = records_df.selectExpr(
        "dataset", "explode_outer(leaves) AS (path, leaf)"
    )
    # Fall back to a string column if an integer overflows BIGINT, to avoid losing precision.
    overflows_bigint = (
        "leaf.kind = 'integer' AND try_cast(leaf.value AS BIGINT) IS NULL"
    )
    kind = expr(f"IF({overflows_bigint}, 'string', leaf.kind) AS kind")
    fields_df = (
        _summarize_paths(
            leaves_df.groupBy("dataset", "path", kind).count(), ["dataset"]
        )
        .orderBy(desc("n_present"), "dataset", "path")
        .selectExpr("dataset", "path", _COLUMN_TYPE)
    )
    columns: dict[str, dict[str, StructField]] = {}
    used_names = set()
    for dataset, path, column_type in fields_df.collect():
        dataset_columns = columns.setdefault(dataset, {})
        if path is None:
            continue
        name = path
        # Unlike JSON field names, column names are case-insensitive. On a collision, the more
        # frequent field keeps its name.
        while (dataset, name.lower()) in used_names or name.lower() in _RESERVED_NAMES:
            name += "_"
        used_names.add((dataset, name.lower()))
        dataset_columns[path] = StructField(
            name, _WIDE_TYPES.get(column_type, StringType())
        )
    return columns
