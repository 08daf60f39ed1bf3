"""The full ETL pipeline, starting from either landed tables or logged API responses.

Rows are filtered in three stages, each applied only to the rows that passed the previous one:

1. rows that violate their table's contract are *invalid*;
2. sports and seasons whose sport is not in both tables are *unmatched*;
3. divisions, seasons and team seasons that reference an unknown league are *orphaned*.

Passing rows are written to ``curated/TABLE`` and rejected rows, with their failed rules, to
``rejected/TABLE``; a rerun overwrites both. Each job returns one row of counts per table. Strict
mode raises ``ContractViolationError`` on invalid or orphaned rows and publishes nothing.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from dugout.curation.publish import count_rows, publish
from dugout.ingest.landing import land_missing_datasets
from dugout.ingest.scope import FULL_SCOPE, Scope
from dugout.operators.contracts import PASSES, fails_any
from dugout.operators.shape import union_labelled
from dugout.plans.builds import (
    BUILDS,
    DEFAULT_REPAIRS,
    LeagueRepairOptions,
    build_checked_tables,
)
from dugout.plans.keys import (
    LEAGUE_RULE,
    SPORT_RULES,
    check_league_keys,
    check_sport_keys,
)
from dugout.sources.datasets import RAW_TABLES
from dugout.sources.storage import output_folder
from dugout.sources.tables import read_tables

# A row's status after the three validation stages.
ROW_STATUS_SQL = f"""CASE
    WHEN {PASSES} THEN 'kept'
    WHEN {fails_any(SPORT_RULES.values())} THEN 'unmatched'
    WHEN {fails_any([LEAGUE_RULE])} THEN 'orphaned'
    ELSE 'invalid'
END"""

# Tables referenced by foreign key checks. They are reused, so they are worth staging.
KEY_TABLES = ("sports", "seasons", "leagues")

_STAGE_COUNTS = {"n_built": "true"} | {
    f"n_{status}": f"{ROW_STATUS_SQL} = '{status}'"
    for status in ("invalid", "unmatched", "orphaned", "kept")
}


def etl_warm_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
    strict: bool = False,
) -> DataFrame:
    """Build seven repaired, validated tables from five landed tables, enforcing foreign keys."""
    out_dir = output_folder(spark, out_dir, "etl")
    tables = enforce_keys(
        build_checked_tables(spark, data_dir, staged=KEY_TABLES, repairs=repairs)
    )
    published = publish(spark, tables, out_dir, strict, tolerated=SPORT_RULES.values())
    return count_rows(spark, published, "table_name", _STAGE_COUNTS)


def etl_cold_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = FULL_SCOPE,
    repairs: LeagueRepairOptions | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract and land five datasets from ``api_responses``, then curate them.

    A restart with the same ``out_dir`` skips fully landed datasets. By default, repairs use the
    scope's current season. Strict mode also raises ``FailedRequestsError`` if any URL has no
    usable response.
    """
    out_dir = output_folder(spark, out_dir, "etl")
    land_missing_datasets(spark, data_dir, out_dir, scope=scope, strict=strict)
    return curate_raw_tables(
        spark, out_dir, repairs or LeagueRepairOptions(scope.current_season), strict
    )


def curate_raw_tables(
    spark: SparkSession, base_dir: str, repairs: LeagueRepairOptions, strict: bool
) -> DataFrame:
    """Curate a directory's raw tables in place; return raw (``n_landed``) and per-stage counts."""
    stage_counts = etl_warm_run(
        spark, base_dir, base_dir, repairs=repairs, strict=strict
    )
    raw_tables = read_tables(spark, base_dir, RAW_TABLES)
    sources = {
        name: raw_tables[build.inputs[0]].select() for name, build in BUILDS.items()
    }
    raw_counts = union_labelled(sources, "table_name").groupBy("table_name").count()
    n_landed = coalesce("count", lit(0)).alias("n_landed")
    return stage_counts.join(raw_counts, "table_name", "left").select(
        "table_name", n_landed, *_STAGE_COUNTS
    )


def enforce_keys(checked_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply the sport and league key checks (stages 2 and 3) to the seven checked tables."""
    matched_tables = {**checked_tables, **check_sport_keys(checked_tables)}
    return matched_tables | check_league_keys(matched_tables)
