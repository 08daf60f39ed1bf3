"""Build training and test examples from season calendars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofyear, expr

from dugout.plans.calendars import get_valid_regular_seasons
from dugout.plans.snapshots import filter_valid_years

HOLDOUT_INTERVAL_YEARS = 5


def build_season_examples(raw_seasons: DataFrame, has_label: str) -> DataFrame:
    """Return the calendars that have a valid year and a regular season of at least two days.

    ``role`` is ``missing`` unless the SQL condition ``has_label`` is true. Of the labelled rows,
    every fifth year is held out as ``test`` to evaluate accuracy; the rest are ``train``.
    ``n_days`` is the length of the regular season and ``start_day`` the day of the year it starts.
    """
    role_expr = f"""CASE
        WHEN ({has_label}) IS NOT TRUE THEN 'missing'
        WHEN season % {HOLDOUT_INTERVAL_YEARS} = 0 THEN 'test'
        ELSE 'train'
    END"""
    calendars = filter_valid_years(get_valid_regular_seasons(raw_seasons)).filter(
        "regular_start < regular_end"
    )
    return calendars.withColumns(
        {
            "role": expr(role_expr),
            "n_days": expr("datediff(regular_end, regular_start) + 1"),
            "start_day": dayofyear("regular_start"),
        }
    )
