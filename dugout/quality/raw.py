"""Data quality audits of the raw tables, before any repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from dugout.functions.parsing import parse_year, is_digits
from dugout.functions.sqltext import literal
from dugout.operators.contracts import DATE, INT32, UINT32
from dugout.operators.joins import anti_join
from dugout.operators.repeats import flag_repeats
from dugout.operators.shape import union_labelled, unpivot_as_text
from dugout.plans.contracts import LINK_PATTERN, NO_LEAGUE
from dugout.sources.datasets import RAW_TABLES, RawColumn
from dugout.sources.tables import read_tables

# Maps each foreign key column of a team snapshot to the table it references.
TEAM_REFERENCES = {
    "sport_id": "raw_sports",
    "league_id": "raw_leagues",
    "spring_league_id": "raw_leagues",
    "division_id": "raw_divisions",
    "parent_org_id": "raw_teams",
}

# Maps each entity to its snapshot table and the attributes its dimension treats as constant.
STABLE_ATTRIBUTES = {
    "team": ("raw_teams", ("active", "link")),
    "division": ("raw_divisions", ("active", "link", "league_id")),
}

_KEY_COLUMNS = ("id", "season", "third_id")


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values that cannot be cast to their declared types, with the failure reason."""
    failure_dfs = {}
    for table, df in read_tables(spark, data_dir, RAW_TABLES).items():
        stack_args = list(
            filter(None, (_cast_check_sql(table, c) for c in RAW_TABLES[table].columns))
        )
        failure_dfs[table] = df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, raw_value, reason)"
        )
    return (
        union_labelled(failure_dfs, "table_name")
        .filter("raw_value IS NOT NULL")
        .groupBy("table_name", "column_name", "raw_value", "reason")
        .agg(count("*").alias("n_rows"))
    )


def _cast_check_sql(table: str, column: RawColumn) -> str | None:
    """Return SQL for the column name, failing value and reason, or None if no cast applies."""
    if column.type == "bigint":
        is_signed = (table, column.name) == ("raw_teams", "league_id")
        target_type = INT32 if is_signed else UINT32
        reason = "'out_of_range'"
    elif column.name == "season":
        target_type = UINT32
        reason = f"IF({is_digits('season')}, 'out_of_range', 'not_a_number')"
    elif column.path.startswith("seasonDateInfo."):
        target_type, reason = DATE, "'not_a_date'"
    else:
        return None
    cast_failed = f"{target_type.convert(column.name, column.type)} IS NULL"
    return f"{literal(column.name)}, IF({cast_failed}, string({column.name}), NULL), {reason}"


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw tables; ``n_versions`` is 1 for exact duplicates.

    ``third_id`` is the sport id for seasons and the league id for teams.
    """
    version_dfs = {}
    for table, df in read_tables(spark, data_dir, RAW_TABLES).items():
        key_exprs = [
            f"{c} AS {alias}" for c, alias in zip(RAW_TABLES[table].key, _KEY_COLUMNS)
        ]
        version_dfs[table] = (
            df.groupBy(*df.columns).count().selectExpr(*key_exprs, "count")
        )
    return (
        union_labelled(version_dfs, "table_name")
        .groupBy("table_name", *_KEY_COLUMNS)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .filter("n_rows > 1")
    )


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that are null, do not match ``LINK_PATTERN``, or point to the wrong record."""
    tables = ["raw_sports", "raw_leagues", "raw_divisions", "raw_teams"]
    link_dfs = {
        RAW_TABLES[table].name: df.select("id", "link")
        for table, df in read_tables(spark, data_dir, tables).items()
    }
    expected_path = "'/' || dataset || '/' || id"
    # Nearly all links are in the standard form, so filter those out before the shuffle and regex.
    is_nonstandard = f"(link = '/api/v1' || {expected_path}) IS NOT TRUE"
    problem_sql = f"""CASE
        WHEN link IS NULL THEN 'missing'
        WHEN target IS NULL THEN 'no_match'
        WHEN NOT target <=> {expected_path} THEN 'wrong_target'
    END"""
    return (
        union_labelled(link_dfs, "dataset")
        .filter(is_nonstandard)
        .groupBy("dataset", "id", "link")
        .agg(
            expr(
                f"nullif(regexp_extract(link, {literal(LINK_PATTERN)}, 1), '') AS api_version"
            ),
            expr(
                f"nullif(regexp_extract(link, {literal(LINK_PATTERN)}, 2), '') AS target"
            ),
            expr("count(*) AS n_rows"),
        )
        .withColumn("problem", expr(problem_sql))
        .filter("problem IS NOT NULL")
        .select("dataset", "id", "link", "problem", "api_version", "target", "n_rows")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, distinct and duplicate counts, and maximum byte length."""
    raw_dfs = read_tables(spark, data_dir, RAW_TABLES)
    value_counts_df = union_labelled(
        {table: _count_values(raw_dfs[table]) for table in raw_dfs}, "table_name"
    )
    column_literals = [
        f"({literal(table)}, {position}, {literal(column)})"
        for table, df in raw_dfs.items()
        for position, column in enumerate(df.columns)
    ]
    columns_df = spark.sql(
        f"VALUES {', '.join(column_literals)} AS t(table_name, place, column_name)"
    )
    is_null = "number IS NULL AND text IS NULL"
    profiles_df = value_counts_df.groupBy("table_name", "place").agg(
        expr("sum(count) AS n_rows"),
        expr(f"sum(IF({is_null}, count, 0)) AS n_null"),
        expr(f"count_if(NOT ({is_null})) AS n_distinct"),
        expr(f"count_if(NOT ({is_null}) AND count > 1) AS n_repeated"),
        expr("CAST(max(octet_length(text)) AS BIGINT) AS max_bytes"),
    )
    joined_df = columns_df.join(profiles_df, ["table_name", "place"], "left").drop(
        "place"
    )
    return joined_df.fillna(0, ["n_rows", "n_null", "n_distinct", "n_repeated"])


def _count_values(df: DataFrame) -> DataFrame:
    """Count values per column in one scan, with strings in ``text`` and the rest in ``number``."""
    stack_args = [
        (
            f"{position}, NULL, {name}"
            if data_type == "string"
            else f"{position}, bigint({name}), NULL"
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    stacked_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, number, text)"
    )
    return stacked_df.groupBy("place", "number", "text").count()


def team_reference_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned sport, league, division and parent foreign keys in team snapshots."""
    raw_dfs = read_tables(spark, data_dir, dict.fromkeys(TEAM_REFERENCES.values()))
    id_dfs = {
        column: raw_dfs[table].select("id") for column, table in TEAM_REFERENCES.items()
    }
    known_ids_df = union_labelled(id_dfs, "column_name")
    references_df = (
        raw_dfs["raw_teams"]
        .unpivot("id", list(TEAM_REFERENCES), "column_name", "missing_id")
        .filter("missing_id IS NOT NULL")
        .filter(f"NOT (column_name = 'league_id' AND missing_id = {NO_LEAGUE})")
        .groupBy("column_name", "missing_id", "id")
        .count()
    )
    return (
        anti_join(
            references_df,
            known_ids_df,
            {"missing_id": "id", "column_name": "column_name"},
        )
        .groupBy("column_name", "missing_id")
        .agg(F.sum("count").alias("n_rows"), count("id").alias("n_teams"))
    )


def snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams and divisions whose snapshots conflict on an attribute that should not change.

    Each conflicting value is reported with its row count and its first and last season.
    """
    raw_dfs = read_tables(
        spark, data_dir, [table for table, _ in STABLE_ATTRIBUTES.values()]
    )
    unpivoted_dfs = {}
    for entity, (table, attributes) in STABLE_ATTRIBUTES.items():
        variants_df = (
            raw_dfs[table]
            .filter("id IS NOT NULL")
            .withColumn("year", expr(parse_year("season")))
            .groupBy("id", *attributes)
            .agg(
                expr(
                    "struct(count(*) AS n, min(year) AS first, max(year) AS last) AS seen"
                )
            )
        )
        unpivoted_dfs[entity] = unpivot_as_text(
            variants_df, ["id", "seen"], attributes, "attribute", "value"
        )
    key_columns = ["entity", "id", "attribute"]
    values_df = (
        union_labelled(unpivoted_dfs, "entity")
        .groupBy(*key_columns, "value")
        .agg(
            F.sum("seen.n").alias("n_rows"),
            F.min("seen.first").alias("first_season"),
            F.max("seen.last").alias("last_season"),
        )
    )
    return (
        flag_repeats(values_df, {"is_disputed": key_columns})
        .filter("is_disputed")
        .drop("is_disputed")
    )
