"""Build the seven curated tables from the five raw tables.

Every build returns a checked table: all rows, valid or not, with a ``failed_rules`` column. Extra
raw columns listed in ``keep`` are passed through without validation.
"""

from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dugout.operators import repair
from dugout.operators.contracts import (
    check_rules,
    check_table,
    conform_schema,
    passing_rows,
)
from dugout.operators.modes import canonicalize_by_mode, impute_by_mode
from dugout.plans import contracts
from dugout.plans.calendars import get_played_calendars, repair_dates, with_defaults
from dugout.plans.division_names import count_name_votes
from dugout.session import run_concurrently
from dugout.sources.datasets import CURRENT_SEASON
from dugout.sources.storage import stage
from dugout.sources.tables import read_table

# Leagues whose name matches this pattern share another league's sort order in the source data.
SHARED_SORT_ORDER_PATTERN = "CONCEBE"

# Raw columns used to deduplicate snapshots into dimension rows.
VARIANT_COLUMNS = {
    "divisions": ("id", "league_id", "active", "link"),
    "teams": ("id", "link", "active"),
}


@dataclass(frozen=True)
class LeagueRepairOptions:
    """Options for ``build_leagues``, forwarded by every job that builds the leagues table."""

    current_season: int = CURRENT_SEASON
    shared_sort_order: str = SHARED_SORT_ORDER_PATTERN


DEFAULT_REPAIRS = LeagueRepairOptions()


def build_sports(raw_sports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the sports table, with one row per source sport."""
    return check_table(
        _rename_common_columns("sport", raw_sports), contracts.SPORTS, keep
    )


def build_leagues(
    raw_leagues: DataFrame,
    current_season: int = CURRENT_SEASON,
    shared_sort_order: str = SHARED_SORT_ORDER_PATTERN,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one row per source league, repairing known uniqueness violations.

    When an abbreviation is duplicated, the league playing in ``current_season`` keeps it and the
    others get their last season appended. ``sort_order`` is incremented for leagues whose name
    matches ``shared_sort_order``. Contract validation reports any remaining duplicates.
    """
    repaired_df = raw_leagues.transform(
        repair.disambiguate_labels,
        "abbreviation",
        qualifier="season",
        current=str(current_season),
    ).transform(
        repair.bump_where_matches, "sort_order", text="name", pattern=shared_sort_order
    )
    leagues_df = _rename_common_columns("league", repaired_df).withColumnRenamed(
        "season", "last_season"
    )
    return check_table(leagues_df, contracts.LEAGUES, keep)


def build_seasons(raw_seasons: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one repaired calendar per played season. Malformed dates fail even if imputed."""
    played_df = with_defaults(get_played_calendars(raw_seasons, keep))
    typed_df = conform_schema(played_df, contracts.SEASONS, keep)
    return check_rules(repair_dates(typed_df), contracts.SEASONS)


def build_divisions(
    raw_divisions: DataFrame, raw_leagues: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row per division, using the most frequent name or names across its snapshots.

    Snapshots that conflict on other attributes remain separate rows for validation to report.
    """
    variants_df = raw_divisions.select(*VARIANT_COLUMNS["divisions"], *keep).distinct()
    votes_df = count_name_votes(raw_divisions, raw_leagues, contenders_only=True)
    # Stage the result so the duplicate key check does not recompute the vote counts.
    canonical_df = stage(
        canonicalize_by_mode(variants_df, votes_df, "id", "name"), "named-divisions"
    )
    return check_table(
        _rename_common_columns("division", canonical_df), contracts.DIVISIONS, keep
    )


def build_division_seasons(
    raw_divisions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row per division snapshot, recording the seasons in which each division existed."""
    return check_table(
        _rename_common_columns("division", raw_divisions),
        contracts.DIVISION_SEASONS,
        keep,
    )


def build_teams(raw_teams: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one row per team. Conflicting snapshots produce multiple rows that fail validation."""
    variants_df = raw_teams.select(*VARIANT_COLUMNS["teams"], *keep).distinct()
    return check_table(
        _rename_common_columns("team", variants_df), contracts.TEAMS, keep
    )


def build_team_seasons(
    raw_teams: DataFrame, keep_unaffiliated: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row per team snapshot, imputing null locations with the team's most frequent one.

    A team without a league gets ``NO_LEAGUE``, or fails validation if ``keep_unaffiliated`` is
    false.
    """
    snapshots_df = raw_teams.withColumnsRenamed({"id": "team_id", "name": "team_name"})
    if keep_unaffiliated:
        snapshots_df = repair.fill_defaults(
            snapshots_df, {"league_id": contracts.NO_LEAGUE}
        )
    imputed_df = impute_by_mode(snapshots_df, "team_id", "location_name")
    return check_table(imputed_df, contracts.TEAM_SEASONS, keep)


class BuildSpec(NamedTuple):
    """A build function and the names of the raw tables it takes as arguments."""

    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]


BUILDS = {
    "sports": BuildSpec(build_sports, ("raw_sports",)),
    "leagues": BuildSpec(build_leagues, ("raw_leagues",)),
    "seasons": BuildSpec(build_seasons, ("raw_seasons",)),
    "divisions": BuildSpec(build_divisions, ("raw_divisions", "raw_leagues")),
    "division_seasons": BuildSpec(build_division_seasons, ("raw_divisions",)),
    "teams": BuildSpec(build_teams, ("raw_teams",)),
    "team_seasons": BuildSpec(build_team_seasons, ("raw_teams",)),
}
TABLES = tuple(BUILDS)


def build_checked_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
) -> DataFrame:
    """Build one curated table from the raw tables in ``data_dir``."""
    raw_dfs = [read_table(spark, data_dir, name) for name in BUILDS[table].inputs]
    return build_table(table, raw_dfs, repairs)


def build_table(
    table: str,
    raw_dfs: Sequence[DataFrame],
    repairs: LeagueRepairOptions,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one curated table from the inputs declared for it in ``BUILDS``."""
    return BUILDS[table].plan(
        *raw_dfs, keep=keep, **(asdict(repairs) if table == "leagues" else {})
    )


def build_checked_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = TABLES,
    staged: Container[str] = (),
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
) -> dict[str, DataFrame]:
    """Build curated tables concurrently, materializing those in ``staged`` for reuse."""

    def build(table: str) -> DataFrame:
        checked_df = build_checked_table(spark, data_dir, table, repairs)
        return stage(checked_df, f"checked-{table}") if table in staged else checked_df

    return run_concurrently(spark, build, tables)


def stage_valid_rows(
    spark: SparkSession,
    data_dir: str,
    columns_by_table: Mapping[str, Sequence[str]],
    repairs: LeagueRepairOptions = DEFAULT_REPAIRS,
) -> dict[str, DataFrame]:
    """Stage the selected columns of each table's valid rows for downstream joins.

    Spark cannot estimate the output size of a build, so it would shuffle a large table to join it
    with a small one. Staged tables have known sizes, which allows broadcast joins.
    """

    def stage_table(table: str) -> DataFrame:
        valid_df = passing_rows(build_checked_table(spark, data_dir, table, repairs))
        return stage(valid_df.select(*columns_by_table[table]), f"valid-{table}")

    return run_concurrently(spark, stage_table, columns_by_table)


def _rename_common_columns(entity: str, raw_df: DataFrame) -> DataFrame:
    """Rename the columns common to the raw tables to curated names, such as ``league_abbr``."""
    suffixes = {
        "id": "id",
        "code": "code",
        "name": "name",
        "abbreviation": "abbr",
        "link": "link",
    }
    column_mapping = {
        column: f"{entity}_{suffix}" for column, suffix in suffixes.items()
    }
    return raw_df.withColumnsRenamed(column_mapping | {"active": "is_active"})
