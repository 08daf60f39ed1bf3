"""Jobs that curate a single table from the raw tables in a data directory.

Each ``curate_`` job publishes its table and returns all rows with their ``failed_rules``.
In strict mode, it raises ``ContractViolationError`` and publishes nothing if any row fails.
"""

from pyspark.sql import DataFrame, SparkSession

from dugout.curation.publish import publish
from dugout.operators.contracts import (
    DATE,
    FAILED_RULES,
    Contract,
    conform_schema,
    raise_on_failures,
)
from dugout.plans import contracts
from dugout.plans.builds import (
    DEFAULT_REPAIRS,
    LeagueRepairOptions,
    build_checked_table,
)
from dugout.plans.calendars import (
    get_played_calendars,
    repair_calendars,
    typed_calendars,
)
from dugout.sources.storage import output_folder
from dugout.sources.tables import read_table


def curate_sports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build the sport dimension and validate it against its contract."""
    return _curate_table("sports", spark, data_dir, out_dir, strict)


def curate_leagues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
    strict: bool = False,
) -> DataFrame:
    """Build the league dimension, repairing duplicate abbreviations and sort orders."""
    return _curate_table("leagues", spark, data_dir, out_dir, strict, repairs)


def curate_seasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Repair and validate the season calendars.

    Publishes all columns, but returns only the primary key and ``failed_rules``.
    """
    seasons = _curate_table("seasons", spark, data_dir, out_dir, strict)
    return seasons.select(*contracts.SEASONS.primary_key, FAILED_RULES)


def curate_divisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate yearly division snapshots into a dimension with one canonical name each."""
    return _curate_table("divisions", spark, data_dir, out_dir, strict)


def curate_division_seasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build the bridge table that maps divisions to the seasons in which they existed."""
    return _curate_table("division_seasons", spark, data_dir, out_dir, strict)


def curate_teams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate yearly team snapshots into the team dimension, flagging conflicts."""
    return _curate_table("teams", spark, data_dir, out_dir, strict)


def curate_team_seasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build the team history, filling in missing locations.

    Unaffiliated teams are assigned a placeholder league key.
    """
    return _curate_table("team_seasons", spark, data_dir, out_dir, strict)


def repair_season_calendars(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Cast, fill and repair each played season's calendar, retaining any that stay inconsistent.

    Malformed dates become null; strict mode raises ``ContractViolationError`` instead.
    """
    raw_seasons = read_table(spark, data_dir, "raw_seasons")
    if strict:
        date_fields = tuple(
            field for field in contracts.SEASONS.fields if field.type == DATE
        )
        typed_df = conform_schema(
            get_played_calendars(raw_seasons), Contract("seasons", date_fields)
        )
        raise_on_failures({"seasons": typed_df})
    return repair_calendars(typed_calendars(raw_seasons))


def _curate_table(
    table: str,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    strict: bool,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
) -> DataFrame:
    out_dir = output_folder(spark, out_dir, f"curate-{table}")
    checked_df = build_checked_table(spark, data_dir, table, repairs)
    return publish(spark, {table: checked_df}, out_dir, strict)[table]
