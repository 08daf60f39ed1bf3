"""Parse, impute and repair season calendar dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dugout.operators import repair
from dugout.operators.contracts import UINT32
from dugout.operators.shape import cast_by_pattern, select_rename

# Maps raw column names to calendar column names, in the order of the seasons contract.
CALENDAR_COLUMN_MAPPING = {
    "id": "league_id",
    "season": "season",
    "sport_id": "sport_id",
    "num_games": "n_games",
    "num_teams": "n_teams",
    "divisions_in_use": "has_divisions",
    "has_split_season": "has_split_season",
    "num_wildcard_teams": "n_wildcard_teams",
    "pre_season_start_date": "pre_start",
    "pre_season_end_date": "pre_end",
    "spring_start_date": "spring_start",
    "spring_end_date": "spring_end",
    "season_start_date": "season_start",
    "regular_season_start_date": "regular_start",
    "last_date_1st_half": "first_half_end",
    "all_star_date": "all_star_game",
    "first_date_2nd_half": "second_half_start",
    "regular_season_end_date": "regular_end",
    "post_season_start_date": "post_start",
    "post_season_end_date": "post_end",
    "season_end_date": "season_end",
    "offseason_start_date": "off_start",
    "off_season_end_date": "off_end",
}

DATE_COLUMN_PATTERN = "_start$|_end$|^all_star_game$"

# Maps each column that ``repair_calendars`` may change to the kind of repair applied.
REPAIR_KINDS = {
    "n_wildcard_teams": "default",
    "has_split_season": "default",
    "pre_end": "fill",
    "off_start": "fill",
    "regular_end": "clamp",
    "first_half_end": "trim",
    "off_end": "clear",
}


def rename_calendar_columns(
    raw_seasons: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and rename the raw columns, leaving seasons and dates as strings."""
    return select_rename(raw_seasons, CALENDAR_COLUMN_MAPPING | dict(zip(keep, keep)))


def get_played_calendars(raw_seasons: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename the raw columns and keep calendars with non-null game and team counts."""
    return repair.drop_null_rows(
        rename_calendar_columns(raw_seasons, keep), ["n_games", "n_teams"]
    )


def parse_date_columns(calendars_df: DataFrame) -> DataFrame:
    """Parse the fifteen date columns; malformed values become null."""
    return cast_by_pattern(calendars_df, DATE_COLUMN_PATTERN)


def get_valid_regular_seasons(raw_seasons: DataFrame) -> DataFrame:
    """Return unrepaired calendars whose regular-season start and end are valid, ordered dates."""
    return parse_date_columns(rename_calendar_columns(raw_seasons)).filter(
        "regular_start <= regular_end"
    )


def typed_calendars(raw_seasons: DataFrame) -> DataFrame:
    """Return unrepaired calendars of played seasons, with the season and date columns cast."""
    season = expr(UINT32.convert("season", "string"))
    return parse_date_columns(get_played_calendars(raw_seasons)).withColumn(
        "season", season
    )


def repair_calendars(typed_df: DataFrame) -> DataFrame:
    """Apply all calendar repairs. The operation is idempotent and preserves extra columns."""
    return repair_dates(with_defaults(typed_df))


def with_defaults(calendars_df: DataFrame) -> DataFrame:
    """Fill null ``n_wildcard_teams`` with 0 and null ``has_split_season`` with false."""
    return repair.fill_defaults(
        calendars_df, {"n_wildcard_teams": 0, "has_split_season": False}
    )


def repair_dates(typed_df: DataFrame) -> DataFrame:
    """Impute missing dates, then correct out-of-order dates.

    Imputation runs first because ``off_end`` is compared with the imputed ``off_start``.
    """
    return (
        typed_df.transform(repair.fill_from_column, "pre_end", source="season_start")
        .transform(repair.fill_date_offset, "off_start", source="season_end", days=1)
        .transform(repair.clamp_to_column, "regular_end", bound="season_end")
        .transform(
            repair.trim_overlap, end="first_half_end", next_start="second_half_start"
        )
        .transform(repair.null_inverted_end, start="off_start", end="off_end")
    )
