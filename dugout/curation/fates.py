"""Record-level lineage: trace each dropped, rejected or published row to its source response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from dugout.curation.pipeline import ROW_STATUS_SQL, KEY_TABLES, enforce_keys
from dugout.ingest.extract import extract_datasets
from dugout.ingest.scope import FULL_SCOPE, Scope
from dugout.operators.contracts import FAILED_RULES, as_checked
from dugout.operators.joins import lookup_join
from dugout.operators.shape import union_labelled
from dugout.plans.builds import (
    BUILDS,
    TABLES,
    VARIANT_COLUMNS,
    LeagueRepairOptions,
    build_table,
)
from dugout.session import run_concurrently
from dugout.sources.datasets import DATASETS
from dugout.sources.storage import output_folder, stage
from dugout.sources.tables import read_table

_RECORD_KEY = ("response_id", "record_no", "id")


def trace_record_fates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = FULL_SCOPE,
    repairs: LeagueRepairOptions | None = None,
) -> DataFrame:
    """Trace each record in ``api_responses`` to every downstream curated table.

    ``fate`` is ``dropped`` for a season with a null game or team count. Otherwise it is the status
    the full pipeline gives the derived row: ``invalid`` (with its ``failed_rules``), ``unmatched``,
    ``orphaned`` or ``kept``. Snapshots merged into one division or team row share its status. The
    raw tables are landed in ``out_dir``.
    """
    responses = read_table(spark, data_dir, "api_responses")
    out_dir = output_folder(spark, out_dir, "record-fates")
    landed = extract_datasets(responses, DATASETS, out_dir, scope=scope)
    raw_tables = {
        DATASETS[dataset].table: records for dataset, records in landed.items()
    }
    repairs = repairs or LeagueRepairOptions(scope.current_season)

    def with_origin(table: str) -> DataFrame:
        """Add an ``origin`` lineage column: the record key, or the snapshots' shared columns."""
        origin = struct(*VARIANT_COLUMNS.get(table, _RECORD_KEY))
        return raw_tables[BUILDS[table].inputs[0]].withColumn("origin", origin)

    def build_with_lineage(table: str) -> DataFrame:
        inputs = [
            with_origin(table),
            *(raw_tables[name] for name in BUILDS[table].inputs[1:]),
        ]
        checked_df = build_table(table, inputs, repairs, keep=["origin"])
        keys = [
            column
            for column in ("sport_id", "league_id")
            if column in checked_df.columns
        ]
        checked_df = checked_df.select("origin", *keys, FAILED_RULES)
        return (
            stage(checked_df, f"traced-{table}") if table in KEY_TABLES else checked_df
        )

    checked_tables = enforce_keys(run_concurrently(spark, build_with_lineage, TABLES))

    def get_statuses(table: str) -> DataFrame:
        df = checked_tables[table].selectExpr(
            "origin", f"{ROW_STATUS_SQL} AS fate", FAILED_RULES
        )
        if table in VARIANT_COLUMNS:
            df = lookup_join(with_origin(table), df, "origin", nulls_match=True)
        else:
            df = df.select("origin.*", "fate", FAILED_RULES)
        if table == "seasons":
            unplayed = raw_tables["raw_seasons"].filter(
                "num_games IS NULL OR num_teams IS NULL"
            )
            df = df.unionByName(
                as_checked(unplayed.selectExpr(*_RECORD_KEY, "'dropped' AS fate"))
            )
        return df.select(*_RECORD_KEY, "fate", FAILED_RULES)

    lineage_df = union_labelled(
        {table: get_statuses(table) for table in TABLES}, "table_name"
    )
    urls = responses.filter("status = 200").select("response_id", "url").distinct()
    return lookup_join(lineage_df, urls, "response_id").selectExpr(
        "table_name",
        "response_id",
        "record_no",
        "url",
        "id",
        "fate",
        f"IF(fate = 'invalid', {FAILED_RULES}, array()) AS {FAILED_RULES}",
    )
