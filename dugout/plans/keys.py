"""Referential integrity checks for ``sport_id`` and ``league_id``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dugout.operators.contracts import passing_rows
from dugout.operators.integrity import (
    check_foreign_key,
    filter_collection,
    keys_with_sentinel,
)
from dugout.plans.contracts import NO_LEAGUE

SPORT_RULES = {"sports": "no_season", "seasons": "unknown_sport"}
LEAGUE_RULE = "unknown_league"
LEAGUE_CHILD_TABLES = ("divisions", "seasons", "team_seasons")


def check_sport_keys(checked_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return sports and seasons, flagging sports without a season and seasons without a sport."""
    related_dfs = {name: checked_dfs[name] for name in SPORT_RULES}
    return filter_collection(related_dfs, "sport_id", SPORT_RULES)


def get_known_league_ids(valid_leagues_df: DataFrame) -> DataFrame:
    """Return the league ids that other tables may reference: valid ids and ``NO_LEAGUE``."""
    return keys_with_sentinel(valid_leagues_df, "league_id", NO_LEAGUE)


def check_league_keys(checked_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the ``LEAGUE_CHILD_TABLES``, flagging rows that reference an unknown league.

    A league is not required to have child rows.
    """
    known_ids_df = get_known_league_ids(passing_rows(checked_dfs["leagues"]))
    return {
        name: check_foreign_key(
            checked_dfs[name], known_ids_df, "league_id", LEAGUE_RULE
        )
        for name in LEAGUE_CHILD_TABLES
    }
