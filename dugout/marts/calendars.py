"""Daily counts of league seasons by phase."""

from pyspark.sql import DataFrame, SparkSession

from dugout.operators.contracts import passing_rows
from dugout.operators.timelines import count_per_day
from dugout.plans.builds import build_seasons
from dugout.sources.tables import read_table

# Inclusive start and end dates of each season phase.
PHASES = {
    "n_pre": ("pre_start", "date_sub(regular_start, 1)"),
    "n_regular": ("regular_start", "regular_end"),
    "n_post": ("date_add(regular_end, 1)", "season_end"),
    "n_off": ("off_start", "off_end"),
}


def daily_season_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid league seasons in pre-season, regular season, post-season and off-season.

    Returns one row per date with at least one active phase. Phases may overlap.
    """
    valid_seasons = passing_rows(
        build_seasons(read_table(spark, data_dir, "raw_seasons"))
    )
    return count_per_day(valid_seasons, PHASES, day="calendar_date")
