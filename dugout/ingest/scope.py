"""Define the subset of the API's data that a run covers."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from dugout.functions.urls import url_has_param, format_request_url
from dugout.sources import datasets

# Fields required by the raw teams table; requesting only these reduces the response size.
REQUIRED_TEAM_FIELDS = (
    datasets.TEAMS.endpoint,
    *dict.fromkeys(
        name for column in datasets.TEAMS.columns for name in column.path.split(".")
    ),
)

Params = dict[str, str]

_YEAR_FIELDS = {
    "seasons": "season_years",
    "divisions": "division_years",
    "teams": "team_years",
}


@dataclass(frozen=True)
class Scope:
    """The years, sport and fields to request. The defaults cover all available data.

    ``sport_id`` restricts seasons, divisions and teams to one sport; None or 0 means all sports.
    Years default to the range from a dataset's first year to ``current_season``. The sports and
    leagues listings each take their own query parameters.

    A large listing may be logged in slices whose URLs have an extra parameter. With
    ``allow_slices``, responses are matched by request parameters; otherwise by exact URL.
    """

    season_years: Sequence[int] | None = None
    division_years: Sequence[int] | None = None
    team_years: Sequence[int] | None = None
    sport_id: int | None = None
    team_fields: Sequence[str] = ()
    extra_sport_ids: Sequence[int] = datasets.UNLISTED_SPORT_IDS
    sports_params: Mapping[str, str] = field(default_factory=dict)
    leagues_params: Mapping[str, str] = field(default_factory=dict)
    current_season: int = datasets.CURRENT_SEASON
    allow_slices: bool = True

    def __post_init__(self) -> None:
        if self.sport_id is not None and self.sport_id < 0:
            raise ValueError("sport_id must not be negative")

    def years(self, dataset: str) -> Sequence[int]:
        """Return the years to request for ``seasons``, ``divisions`` or ``teams``."""
        configured_years = getattr(self, _YEAR_FIELDS[dataset])
        default_years = range(
            self.current_season, datasets.FIRST_YEARS[dataset] - 1, -1
        )
        return default_years if configured_years is None else configured_years

    def moved_on(self) -> Self:
        """Return the next season's scope, which adds that year and requests its leagues."""
        next_season = self.current_season + 1
        configured_years = {name: getattr(self, name) for name in _YEAR_FIELDS.values()}
        return replace(
            self,
            current_season=next_season,
            leagues_params={**self.leagues_params, "season": str(next_season)},
            **{
                name: [next_season, *years]
                for name, years in configured_years.items()
                if years
            },
        )

    def requests(self, dataset: str) -> list[Params]:
        """Return the query parameters of each request that a dataset needs."""
        sport_param = {"sportId": str(self.sport_id)} if self.sport_id else {}
        fields_param = (
            {"fields": ",".join(self.team_fields)} if self.team_fields else {}
        )
        years = ",".join(
            _format_distinct_ints(sorted(self.years("seasons"), reverse=True))
        )
        extra_sport_params = [
            {"sportId": sport_id}
            for sport_id in _format_distinct_ints(self.extra_sport_ids)
        ]
        return {
            "sports": [dict(self.sports_params), *extra_sport_params],
            "leagues": [dict(self.leagues_params)],
            "seasons": (
                [{"hydrate": "schedule", "seasons": years} | sport_param]
                if years
                else []
            ),
            "divisions": [
                {"season": y} | sport_param
                for y in _format_distinct_ints(self.years("divisions"))
            ],
            "teams": [
                {"season": y} | sport_param | fields_param
                for y in _format_distinct_ints(self.years("teams"))
            ],
        }[dataset]

    def covers(self, dataset: str) -> Column:
        """Return a predicate matching a dataset's logged responses within this scope."""
        requests = self.requests(dataset)
        if dataset == "sports" or not self.allow_slices or not requests:
            endpoint = datasets.DATASETS[dataset].endpoint
            return col("url").isin(
                [format_request_url(endpoint, params) for params in requests]
            )

        conditions = [col("dataset") == dataset]
        if dataset == "leagues":
            conditions += [
                url_has_param(name, value)
                for name, value in self.leagues_params.items()
            ]
        else:
            conditions.append(col("sport_id").eqNullSafe(self.sport_id or None))
        if dataset == "seasons" and set(self.years(dataset)) != set(
            FULL_SCOPE.years(dataset)
        ):
            conditions.append(url_has_param("seasons", requests[0]["seasons"]))
        if dataset in ("divisions", "teams"):
            conditions.append(self.covers_year(dataset))
        if dataset == "teams":
            conditions.append(
                col("field_list").eqNullSafe(",".join(self.team_fields) or None)
            )
        return reduce(and_, conditions)

    def covers_year(self, dataset: str) -> Column:
        """Return a predicate checking that the ``season`` column is in scope for a yearly dataset."""
        years = self.years(dataset)
        return expr(
            f"season IN ({', '.join(_format_distinct_ints(years))})"
            if years
            else "false"
        )


FULL_SCOPE = Scope()


def _format_distinct_ints(numbers: Sequence[int]) -> Iterator[str]:
    return (f"{number:d}" for number in dict.fromkeys(numbers))
