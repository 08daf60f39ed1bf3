"""Read raw snapshots with a valid season year, for jobs that track entity history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dugout.functions.parsing import parse_year
from dugout.sources.tables import read_table


def filter_valid_years(snapshots_df: DataFrame) -> DataFrame:
    """Keep rows whose ``season`` is a four-digit year, and cast it to int.

    This limits each entity to 10,000 seasons, which bounds the size of any window over them.
    """
    valid_df = snapshots_df.filter(f"{parse_year('season')} IS NOT NULL")
    return valid_df.withColumn("season", expr("try_cast(season AS INT)"))


def read_yearly_snapshots(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the rows of a raw table that have a valid season year."""
    return filter_valid_years(read_table(spark, data_dir, table))


def read_team_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read team snapshots with a valid season year and a non-null id, renamed to ``team_id``."""
    teams_df = read_yearly_snapshots(spark, data_dir, "raw_teams")
    return teams_df.filter("id IS NOT NULL").withColumnRenamed("id", "team_id")
