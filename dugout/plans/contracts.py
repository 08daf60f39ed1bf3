"""Data contracts for the seven curated tables."""

from dugout.operators.contracts import (
    BOOLEAN,
    DATE,
    INT32,
    STRING,
    UINT32,
    Contract,
    Field,
)

# Sentinel league_id for teams without a league, which keeps the primary key non-null.
NO_LEAGUE = -1

# Matches a record's link, capturing the API version and the resource path.
LINK_PATTERN = r"/api/v([0-9](?:\.[0-9])?)((?:/[a-zA-Z0-9]+)+)"

# Ordering constraints on season dates. The off-season may begin as soon as the regular season
# ends. Spring, all-star and post-season dates are unconstrained.
DATE_ORDER = (
    "pre_start <= pre_end",
    "pre_end <= season_start",
    "season_start < season_end",
    "season_start <= regular_start",
    "regular_start < regular_end",
    "regular_end <= season_end",
    "regular_end <= off_start",
    "off_start < off_end",
    "first_half_end <= second_half_start",
)


def _link_field(name: str) -> Field:
    return Field(name, STRING, unique=True, pattern=LINK_PATTERN)


SPORTS = Contract(
    "sports",
    fields=(
        Field("sport_id", UINT32),
        Field("sport_code", STRING, unique=True, max_bytes=3),
        Field("sport_name", STRING, unique=True),
        Field("sport_abbr", STRING, unique=True),
        Field("sort_order", UINT32, unique=True),
        _link_field("sport_link"),
    ),
    primary_key=("sport_id",),
)

LEAGUES = Contract(
    "leagues",
    fields=(
        Field("league_id", UINT32),
        Field("league_name", STRING),
        Field("league_abbr", STRING, unique=True),
        Field("last_season", UINT32),
        Field("is_active", BOOLEAN),
        Field("sort_order", UINT32, unique=True),
        _link_field("league_link"),
    ),
    primary_key=("league_id",),
)

SEASONS = Contract(
    "seasons",
    fields=(
        Field("league_id", UINT32),
        Field("season", UINT32),
        Field("sport_id", UINT32),
        Field("n_games", UINT32),
        Field("n_teams", UINT32),
        Field("has_divisions", BOOLEAN),
        Field("has_split_season", BOOLEAN),
        Field("n_wildcard_teams", UINT32),
        Field("pre_start", DATE),
        Field("pre_end", DATE),
        Field("spring_start", DATE, nullable=True),
        Field("spring_end", DATE, nullable=True),
        Field("season_start", DATE),
        Field("regular_start", DATE),
        Field("first_half_end", DATE, nullable=True),
        Field("all_star_game", DATE, nullable=True),
        Field("second_half_start", DATE, nullable=True),
        Field("regular_end", DATE),
        Field("post_start", DATE, nullable=True),
        Field("post_end", DATE, nullable=True),
        Field("season_end", DATE),
        Field("off_start", DATE),
        Field("off_end", DATE, nullable=True),
    ),
    primary_key=("league_id", "season", "sport_id"),
    row_rules={"general_causality": " AND ".join(DATE_ORDER)},
)

DIVISIONS = Contract(
    "divisions",
    fields=(
        Field("division_id", UINT32),
        Field("division_name", STRING, unique=True),
        Field("league_id", UINT32),
        Field("is_active", BOOLEAN),
        _link_field("division_link"),
    ),
    primary_key=("division_id", "league_id"),
)

DIVISION_SEASONS = Contract(
    "division_seasons",
    fields=(Field("division_id", UINT32), Field("season", UINT32)),
    primary_key=("division_id", "season"),
)

TEAMS = Contract(
    "teams",
    fields=(
        Field("team_id", UINT32),
        _link_field("team_link"),
        Field("is_active", BOOLEAN),
    ),
    primary_key=("team_id",),
)

TEAM_SEASONS = Contract(
    "team_seasons",
    fields=(
        Field("team_id", UINT32),
        Field("season", UINT32),
        Field("team_name", STRING),
        Field("team_code", STRING),
        Field("league_id", INT32),
        Field("sport_id", UINT32),
        Field("division_id", UINT32, nullable=True),
        Field("location_name", STRING, nullable=True),
        Field("venue_id", UINT32, nullable=True),
        Field("spring_league_id", UINT32, nullable=True),
        Field("spring_venue_id", UINT32, nullable=True),
        Field("parent_org_id", UINT32, nullable=True),
    ),
    primary_key=("team_id", "season", "league_id"),
)

CONTRACTS = {
    contract.name: contract
    for contract in (
        SPORTS,
        LEAGUES,
        SEASONS,
        DIVISIONS,
        DIVISION_SEASONS,
        TEAMS,
        TEAM_SEASONS,
    )
}
