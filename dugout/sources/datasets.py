"""Definitions of the five API datasets: their endpoints, year ranges and schemas."""

from dataclasses import dataclass
from typing import NamedTuple

CURRENT_SEASON = 2026

# First available year of each yearly dataset. All extend through the current season.
FIRST_YEARS = {"seasons": 1894, "divisions": 1963, "teams": 1871}

# Sports omitted by the list endpoint, which must be requested individually by ID.
UNLISTED_SPORT_IDS = (15, 5442)


class RawColumn(NamedTuple):
    """A raw table column and the dotted path of its source field in a JSON record."""

    name: str
    type: str
    path: str


@dataclass(frozen=True)
class Dataset:
    """An API dataset. Responses hold its records in an array under the ``endpoint`` key."""

    name: str
    endpoint: str
    key: tuple[str, ...]
    columns: tuple[RawColumn, ...]

    @property
    def table(self) -> str:
        """The name of the dataset's raw landing table."""
        return f"raw_{self.name}"


def _bigint_column(name: str, path: str | None = None) -> RawColumn:
    return RawColumn(name, "bigint", path or name)


def _string_column(name: str, path: str | None = None) -> RawColumn:
    return RawColumn(name, "string", path or name)


def _boolean_column(name: str, path: str | None = None) -> RawColumn:
    return RawColumn(name, "boolean", path or name)


SPORTS = Dataset(
    "sports",
    endpoint="sports",
    key=("id",),
    columns=(
        _bigint_column("id"),
        _string_column("code"),
        _string_column("name"),
        _string_column("abbreviation"),
        _bigint_column("sort_order", "sortOrder"),
        _string_column("link"),
    ),
)

LEAGUES = Dataset(
    "leagues",
    endpoint="leagues",
    key=("id",),
    columns=(
        _bigint_column("id"),
        _string_column("name"),
        _string_column("abbreviation"),
        _string_column("season"),
        _boolean_column("active"),
        _bigint_column("sort_order", "sortOrder"),
        _string_column("link"),
        _bigint_column("sport_id", "sport.id"),
    ),
)

SEASONS = Dataset(
    "seasons",
    endpoint="leagues",
    key=("id", "season", "sport_id"),
    columns=(
        _bigint_column("id"),
        _string_column("season"),
        _bigint_column("sport_id", "sport.id"),
        _bigint_column("num_games", "numGames"),
        _bigint_column("num_teams", "numTeams"),
        _bigint_column("num_wildcard_teams", "numWildcardTeams"),
        _boolean_column("divisions_in_use", "divisionsInUse"),
        _boolean_column("has_split_season", "hasSplitSeason"),
        _string_column("pre_season_start_date", "seasonDateInfo.preSeasonStartDate"),
        _string_column("pre_season_end_date", "seasonDateInfo.preSeasonEndDate"),
        _string_column("season_start_date", "seasonDateInfo.seasonStartDate"),
        _string_column("spring_start_date", "seasonDateInfo.springStartDate"),
        _string_column("spring_end_date", "seasonDateInfo.springEndDate"),
        _string_column(
            "regular_season_start_date", "seasonDateInfo.regularSeasonStartDate"
        ),
        _string_column("last_date_1st_half", "seasonDateInfo.lastDate1stHalf"),
        _string_column("all_star_date", "seasonDateInfo.allStarDate"),
        _string_column("first_date_2nd_half", "seasonDateInfo.firstDate2ndHalf"),
        _string_column(
            "regular_season_end_date", "seasonDateInfo.regularSeasonEndDate"
        ),
        _string_column("post_season_start_date", "seasonDateInfo.postSeasonStartDate"),
        _string_column("post_season_end_date", "seasonDateInfo.postSeasonEndDate"),
        _string_column("season_end_date", "seasonDateInfo.seasonEndDate"),
        _string_column("offseason_start_date", "seasonDateInfo.offseasonStartDate"),
        _string_column("off_season_end_date", "seasonDateInfo.offSeasonEndDate"),
    ),
)

DIVISIONS = Dataset(
    "divisions",
    endpoint="divisions",
    key=("id", "season"),
    columns=(
        _bigint_column("id"),
        _string_column("name"),
        _string_column("season"),
        _bigint_column("league_id", "league.id"),
        _bigint_column("sport_id", "sport.id"),
        _boolean_column("active"),
        _string_column("link"),
    ),
)

TEAMS = Dataset(
    "teams",
    endpoint="teams",
    key=("id", "season", "league_id"),
    columns=(
        _bigint_column("id"),
        _string_column("season"),
        _string_column("name"),
        _string_column("team_code", "teamCode"),
        _string_column("location_name", "locationName"),
        _bigint_column("league_id", "league.id"),
        _bigint_column("sport_id", "sport.id"),
        _bigint_column("division_id", "division.id"),
        _bigint_column("venue_id", "venue.id"),
        _string_column("venue_name", "venue.name"),
        _bigint_column("spring_league_id", "springLeague.id"),
        _bigint_column("spring_venue_id", "springVenue.id"),
        _bigint_column("parent_org_id", "parentOrgId"),
        _string_column("first_year_of_play", "firstYearOfPlay"),
        _string_column("all_star_status", "allStarStatus"),
        _boolean_column("active"),
        _string_column("link"),
    ),
)

DATASETS = {
    dataset.name: dataset for dataset in (SPORTS, LEAGUES, SEASONS, DIVISIONS, TEAMS)
}
RAW_TABLES = {dataset.table: dataset for dataset in DATASETS.values()}
