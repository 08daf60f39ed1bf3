"""Venue marts, derived from team records because the source API only exposes venues there."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from dugout.functions.parsing import parse_year
from dugout.operators.contracts import UINT32
from dugout.operators.joins import lookup_join
from dugout.operators.modes import mode_non_null
from dugout.operators.timelines import count_overlaps
from dugout.plans.calendars import get_valid_regular_seasons
from dugout.sources.tables import read_table, read_tables


def venue_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the venue dimension that ``team_seasons.venue_id`` refers to.

    Name and location are the most frequent values across snapshots; ties use the lowest value. A
    high ``n_teams`` indicates a placeholder venue. IDs that fail the team history's type check are
    excluded. The season range only includes four-digit seasons, and is null if there are none.
    """
    team_venues = read_table(spark, data_dir, "raw_teams").selectExpr(
        f"{UINT32.convert('venue_id', 'bigint')} AS venue_id",
        f"{parse_year('season')} AS season",
        "id AS team_id",
        "venue_name",
        "location_name",
    )
    team_venues = team_venues.filter("venue_id IS NOT NULL")
    usage_stats = team_venues.groupBy("venue_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        count_distinct("team_id").alias("n_teams"),
    )
    return (
        usage_stats.join(
            mode_non_null(team_venues, "venue_id", "venue_name"), "venue_id", "left"
        )
        .join(
            mode_non_null(team_venues, "venue_id", "location_name"), "venue_id", "left"
        )
        .select("venue_id", "venue_name", "location_name", *usage_stats.columns[1:])
    )


def venue_season_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team seasons that share a home venue during overlapping regular seasons.

    A team's occupancy period spans the calendars of all its leagues in that season.
    """
    raw_tables = read_tables(spark, data_dir, ["raw_teams", "raw_seasons"])
    date_range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    calendars = (
        get_valid_regular_seasons(raw_tables["raw_seasons"])
        .withColumnsRenamed({"regular_start": "first_day", "regular_end": "last_day"})
        .groupBy("league_id", "season")
        .agg(*date_range_aggs)
    )
    teams = raw_tables["raw_teams"].filter("venue_id IS NOT NULL AND id IS NOT NULL")
    occupancies = (
        lookup_join(teams, calendars, ["league_id", "season"], "inner")
        .groupBy("venue_id", col("id").alias("team_id"), "season")
        .agg(*date_range_aggs)
    )
    return count_overlaps(occupancies, "venue_id", "first_day", "last_day").filter(
        "n_overlaps > 0"
    )
